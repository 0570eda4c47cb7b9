"""Physical plans: scans read only the columns used, joins are equi-joins on grid cells."""

import re
from dataclasses import replace

from terrasift.plans import buildings as B
from terrasift.plans import facilities, schools
from terrasift.plans import school_blocks as sb
from terrasift.sources import tables


def plan_of(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^\n]*)>", plan)


def test_footprint_join_prunes_columns_and_uses_cell_keys(spark, sf001):
    blocks = sb.prepared_job_layer(spark, sf001)
    plan = plan_of(B.footprint_block_pairs(tables.footprints(spark, sf001), blocks))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert re.search(r"HashJoin \[region#\d+, _level#\d+, _cx#\d+L, _cy#\d+L\]", plan)
    footprint_scans = [s for s in read_schemas(plan) if "building_id" in s]
    assert footprint_scans and all("ingested_at" not in s and "height" not in s for s in footprint_scans)


def test_school_joins_are_cell_equi_joins(spark, sf001):
    pub, pri, blocks = tables.public_schools(spark, sf001), tables.private_schools(spark, sf001), tables.census_blocks(spark, sf001)
    for df in (schools.school_block_pairs(pub, pri, blocks), facilities.facility_block_pairs(tables.facilities(spark, sf001), blocks)):
        plan = plan_of(df)
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
        assert "_level" in plan and "_cx" in plan


def cell_exchanges(df) -> list[str]:
    """The input columns of every exchange by grid cell."""
    lines = plan_of(df).splitlines()
    at = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(" in line and "_cx" in line]
    return [next(x for x in lines[i + 1 :] if "Project [" in x) for i in at]


def test_few_schools_are_broadcast_to_the_blocks(spark, sf001):
    blocks = tables.census_blocks(spark, sf001)
    for df in (schools.school_block_pairs(tables.public_schools(spark, sf001), tables.private_schools(spark, sf001), blocks), facilities.facility_block_pairs(tables.facilities(spark, sf001), blocks)):
        plan = plan_of(df)
        assert not re.search(r"Exchange hashpartitioning\([^\n]*_cx", plan) and "BroadcastHashJoin" in plan
