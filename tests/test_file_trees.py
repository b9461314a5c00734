"""Tests for reading directories with many raw response files. All responses are synthetic."""

from kerbflow.plans.lake.raw_files import load_new_files
from kerbflow.sources import file_trees
from kerbflow.sources.landing import RawLanding, read_response_files
from tests.compare import assert_rows_equal
from tests.samples import hour
from tests.test_raw_replies import land_file


def test_many_small_files_use_few_partitions_and_no_driver_file_index(spark, tmp_path):
    for doc_id in range(3000):
        (tmp_path / f"{doc_id}.json").write_text(f"reply\n{doc_id}")
    responses_df = read_response_files(spark, str(tmp_path))
    assert not responses_df.inputFiles()
    assert responses_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert_rows_equal(
        responses_df.select("doc_id", "body"), [(n, f"reply\n{n}") for n in range(3000)]
    )


def test_distributed_listing_matches_native_spark_reader(spark, tmp_path, monkeypatch):
    landing_dir = tmp_path / "area [1]"
    names = [
        "7.json",
        "07.json",
        "a b%20/8.json",
        "2024-12-08/c",
        "2024-12-09/07/d",
        "e/_n=1/e",
    ]
    for hour_offset, name in enumerate([*names, ".9.json", "_staged/f", "g._COPYING_"]):
        land_file(landing_dir / name, f"{name}\r\n", hour(hour_offset))
    land_file(landing_dir / "10.json", "", hour(9))
    expected = {
        since: read_response_files(spark, str(landing_dir), since)
        for since in (None, hour(1))
    }
    monkeypatch.setattr(file_trees, "_FEW_FILES", 0)
    for since, expected_df in expected.items():
        assert_rows_equal(
            read_response_files(spark, str(landing_dir), since), expected_df
        )


def test_distributed_read_prunes_earlier_days_and_opens_only_selected_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_trees, "_FEW_FILES", 0)
    for name, hour_offset in {
        "1.json": 5,
        "2.json": 5,
        "3.json": 0,
        "2024-12-08/a": 0,
    }.items():
        land_file(tmp_path / "vehicles" / name, name, hour(hour_offset))
    (tmp_path / "vehicles/2024-12-08/loop").symlink_to("loop")
    selected_df = spark.createDataFrame(
        [("vehicles", 1), ("vehicles", 3)], "feed string, doc_id long"
    )
    responses_df = RawLanding(
        spark, str(tmp_path), hour(1), only=selected_df
    ).vehicles()
    for excluded_file in ("2.json", "3.json"):
        (tmp_path / "vehicles" / excluded_file).unlink()
    assert_rows_equal(responses_df.select("body"), [("1.json",)])


def test_large_directory_load_is_idempotent_and_yields_same_file_registry(
    spark, site, monkeypatch
):
    landing = RawLanding(spark, site.folder("landing"))
    expected_df = load_new_files(landing, site.folder("few")).read()
    monkeypatch.setattr(file_trees, "_FEW_FILES", 0)
    for _ in range(2):
        assert_rows_equal(
            load_new_files(landing, site.folder("many")).read(), expected_df
        )
