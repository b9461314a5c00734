"""Reusable DataFrame operators, independent of any specific table or job."""
