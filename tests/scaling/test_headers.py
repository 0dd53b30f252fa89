import pytest

from playtally.sources.landing import LandingFiles
from tests.support import write_landing_files, sorted_rows


def test_header_detection_avoids_full_sort(spark, tmp_path, written_plans):
    landing_dir = write_landing_files(
        tmp_path, {"a.csv": "\r\n\nx,y\r\n1,2\r\n", "b.csv": "z\n3\n", "c.csv": "\n"}
    )
    files = LandingFiles.under(spark, landing_dir).files.select("object_key", "names")
    assert sorted_rows(files) == [("a.csv", ["x", "y"]), ("b.csv", ["z"])]
    pre_join_plans = [plan.rpartition("Join")[2] for plan in written_plans.values()]
    assert not any(
        "Sort [file" in plan and "FileScan" in plan for plan in pre_join_plans
    )


def test_header_lookup_pushes_down_position_filter(
    spark, tmp_path, written_plans, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    landing_dir = write_landing_files(tmp_path, {"a.csv": "\n\nx\n" + "1\n" * 100})
    assert sorted_rows(
        LandingFiles.under(spark, landing_dir).files.select("names")
    ) == [(["x"],)]
    plan_nodes = "\n".join(written_plans.values()).split("\n")
    scans = [node for node in plan_nodes if "FileScan" in node and "/lines]" in node]
    assert ["LessThanOrEqual(position,2)" in scan for scan in scans] == [False, True]


@pytest.mark.parametrize("split_bytes", ["16", "128m"])
def test_detects_headers_in_edge_case_files_at_any_split_size(
    spark, tmp_path, settings, split_bytes
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    # Synthetic edge-case files.
    files = {
        "blank.csv": "\r\n\n",
        "empty.csv": "",
        "gaps.csv": "y,x\n1,\n2,N/A\n",
        "header_only.csv": "x",
        "late.csv": "\n" * 200 + "x\n3\n",
        "twice.csv": "x\n4\nx\n4\n",
    }
    landing = LandingFiles.under(spark, write_landing_files(tmp_path, files))
    assert sorted_rows(landing.files.select("object_key", "names")) == [
        ("gaps.csv", ["y", "x"]),
        ("header_only.csv", ["x"]),
        ("late.csv", ["x"]),
        ("twice.csv", ["x"]),
    ]
    assert sorted_rows(landing.records(["x"]).groupBy("object_key", "x").count()) == [
        ("gaps.csv", None, 2),
        ("late.csv", "3", 1),
        ("twice.csv", "4", 2),
        ("twice.csv", "x", 1),
    ]
