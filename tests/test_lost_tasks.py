"""Files written directly by Spark tasks must be complete after task failures and retries."""

import uuid
from pathlib import Path

from pyspark.sql import functions as F

from nearloci.session import temporary_conf
from nearloci.sinks.named_files import write_files
from tests.lost_tasks import run_with_and_without_failures
from tests.support import to_multiset, make_df

# Skew most lines into file "3" so that it is assembled from parts written by several tasks.
LINES = [(str(number % 7 if number % 5 == 0 else 3), number) for number in range(2000)]


def write_and_read_files(spark, folder):
    output_dir = Path(folder, uuid.uuid4().hex)
    with temporary_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        write_files(
            make_df(spark, LINES, "file_name string, n long"),
            F.col("n").cast("string"),
            str(output_dir),
            ["n"],
        )
    return make_df(
        spark,
        [(path.name, path.read_text()) for path in output_dir.glob("[!.]*")],
        "name string, text string",
    )


def test_named_files_are_complete_after_task_retries(tmp_path):
    expected = to_multiset(
        (name, "".join(f"{n}\n" for file_name, n in LINES if file_name == name))
        for name in "0123456"
    )
    assert run_with_and_without_failures([write_and_read_files], str(tmp_path))[
        write_and_read_files
    ] == (expected, expected)
