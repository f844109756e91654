"""The command line: reset a report, refresh it from a star folder, write a full report."""

import json
import tempfile

from loomstar.__main__ import main
from loomstar.sources.readers import table_path
from tests.test_golden_refresh import BATCH1, CRAFTSMEN, CUSTOMERS, PRODUCTS
from tests.helpers import star


def test_reset_refresh_and_report_from_the_command_line(spark, capsys):
    root = tempfile.mkdtemp(prefix="cli-")
    s = star(spark, CUSTOMERS, CRAFTSMEN, PRODUCTS, BATCH1)
    for name, df in s.tables().items():
        df.write.parquet(table_path(f"{root}/star", name))

    main(["reset", "--kind", "customer", "--store", f"{root}/store"])
    main(["refresh", "--kind", "customer", "--star", f"{root}/star", "--store", f"{root}/store"])
    main(["refresh", "--kind", "customer", "--star", f"{root}/star", "--store", f"{root}/store"])
    main(["report", "--kind", "marketplace", "--star", f"{root}/star", "--out", f"{root}/market"])
    lines = [json.loads(line) for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    assert lines[1]["inserted"] == 3 and lines[1]["updated"] == 0
    assert lines[2]["inserted"] == 0 and lines[2]["updated"] == 0
    assert lines[1]["mark"] == lines[2]["mark"]
    market = {r.report_period: r.count_order for r in spark.read.parquet(f"{root}/market").collect()}
    assert market == {"2022-01": 5, "2022-02": 1}
