"""The work folder in a session without any checkpoint setting, and staged tables that go away."""

import os
import subprocess
import sys
from pathlib import Path

from shelfwise.session import discarded_stages, materialize, temporary_stages

FIRST_JOB = """
import sys
from pathlib import Path
from shelfwise.plans.loading import daily_sales_load
from shelfwise.session import build_session, materialize, work_root

spark = build_session("local[2]", **{"spark.sql.shuffle.partitions": "2"})
assert daily_sales_load(spark, sys.argv[1]).count() > 0
materialize(spark.range(3))
print("ROOT", work_root(spark))
spark.stop()
"""


def test_first_job_of_a_plain_session_writes_and_leaves_no_stages(sf01, scratch):
    plain = os.environ | {"SPARK_CONF_DIR": scratch, "PYTHONPATH": os.pathsep.join(sys.path)}
    command = [sys.executable, "-c", FIRST_JOB, sf01]
    run = subprocess.run(command, capture_output=True, text=True, timeout=300, env=plain)
    assert run.returncode == 0, run.stderr[-2000:]
    assert "shelfwise-" in run.stdout
    root = Path(run.stdout.split("ROOT ")[1].strip().removeprefix("file:"))
    assert list(root.rglob("fact_sales")) and not list(root.rglob("stage/*"))


def test_discarded_stages_go_and_others_stay(spark):
    with discarded_stages(spark), temporary_stages(spark) as stage:
        gone = [materialize(spark.range(3)), stage(spark.range(3))]
        assert [df.count() for df in gone] == [3, 3]
    kept = materialize(spark.range(3))
    exists = [Path(df.inputFiles()[0].removeprefix("file://")).exists() for df in [*gone, kept]]
    assert exists == [False, False, True]
