"""UTC-day rules hold whatever the session time zone."""

import pytest

from kontora.plans import audits, daily
from kontora.streaming import ledger as S
from tests.conftest import sf_dir
from tests.oracle import assert_same, duck

CASES = {
    "late_transaction_report": (audits.late_transaction_report, audits.LATE_TRANSACTION_REPORT_SQL),
    "daily_snapshot_late_restatement": (daily.daily_snapshot_late_restatement,
                                        daily.DAILY_SNAPSHOT_LATE_RESTATEMENT_SQL),
    "stream_arrival_monitor": (S.stream_arrival_monitor, S.STREAM_ARRIVAL_MONITOR_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_utc_rules_in_another_session_zone(spark, name):
    fn, sql = CASES[name]
    location = sf_dir("sf0.001")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        assert_same(fn(spark, location), duck(location), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
