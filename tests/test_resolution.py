"""Company ids are found for distinct names and plans, and joined to the rows once."""

from pensionlake.operators import resolve

INDEX = "index_id long, lookup_key string, lookup_type string, company_id string, confidence long"


def test_rows_meet_their_companies_in_one_join(spark):
    rows = spark.range(12).selectExpr(
        "id AS row_id", "element_at(array('P1', 'P2', NULL), int(id % 3) + 1) AS plan_code",
        "element_at(array('甲公司', '乙公司', '丙公司', NULL), int(id % 4) + 1) AS customer_name",
        "if(id = 4, '6000000004', NULL) AS company_code", "repeat('x', 9) AS remarks")
    maps = spark.createDataFrame([], "map_id long, map_name string, key string, value string")
    index = spark.createDataFrame([(1, "P1", "plan_code", "6000000001", 1)], INDEX)
    registry = spark.createDataFrame([("乙公司", "6000000002", 1.0)], "__k_name string, registry_id string, registry_confidence double")
    found = resolve.resolve_companies(rows, maps, index, None, "salt", registry=registry)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1
    assert found._jdf.queryExecution().optimizedPlan().toString().count("upper(trim(company_code") <= 4  # once per row, once per pair
    # The rows, with all their columns, are not sorted for the join.
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan.split("ShuffledHashJoin")[0]
    got = {r["row_id"]: r["resolved_by"] for r in found.collect()}
    names = {0: "temp_id", 1: "registry", 2: "temp_id", 3: None}
    assert got == {i: "index:plan_code" if i % 3 == 0 else "row_id" if i == 4 else names[i % 4] for i in range(12)}
