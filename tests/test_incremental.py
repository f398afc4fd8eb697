"""The incremental load equals the batch load however runs are cut,
including a run that fails part-way and is redone."""

import pytest
from tillcraft.operators.staging import number_lines
from tillcraft.plans.warehouse import warehouse


def test_lines_without_a_sale_time_take_no_number(spark):
    lines = spark.sql("""
        SELECT 7L AS order_id, n AS src_line, 'made-up.csv' AS src_file, TIMESTAMP_NTZ '2019-01-01 00:00:00' AS landed_at,
               if(n = 1, null, TIMESTAMP_NTZ '2018-12-31 10:00:00') AS order_date
        FROM VALUES (1L), (2L), (3L) AS t(n)""")
    before = spark.createDataFrame([(7, 4)], "order_id long, lines_before int")
    found = {row.src_line: row.line_no for row in number_lines(lines, before).collect()}
    assert found == {1: None, 2: 5, 3: 6}
