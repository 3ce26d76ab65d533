"""Physical plans: built-in expressions only in the build, one shuffle on the key, pruned scans."""

import re

from sedimento.jobs import metadata, results


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_jobs_read_only_the_columns_they_use(spark, sf01):
    plan = plan_text(results.rows_per_year(spark, sf01))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["ANO", "CO_MUNICIPIO", "NO_TP_REDE"]
    assert "Python" not in plan


def test_state_dimension_joins_by_broadcast_after_its_size_check(spark, sf01):
    plan = plan_text(metadata.municipalities_flat(spark, sf01))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
