"""Plans whose memory and shuffles stay small on large logs."""

from __future__ import annotations

from meshlake.operators import demand as dm
from meshlake.operators import usage as us


def test_reach_sketches_have_no_fixed_size(spark, capsys):
    events = spark.createDataFrame([], "sellerid string, date date, ad_id string, demand_type string")
    dm.seller_daily_reach_approx(events).explain()
    assert "ObjectHashAggregate" in capsys.readouterr().out


def test_rolling_readers_shuffle_no_emails_once_spread_over_days(spark, capsys):
    reads = spark.range(9).selectExpr("'p' dp_id", "'c' dpc_id", "date'2024-01-01' date", "'user' principal_class", "string(id) principalEmail")
    us.contract_rolling_7d_users(reads.select(*us.KEY).distinct(), reads).explain()
    above = capsys.readouterr().out.split("Generate explode")[0]
    assert not [line for line in above.splitlines() if "Exchange" in line and "principalEmail" in line]
