"""Fitted models of supply and station stock."""
