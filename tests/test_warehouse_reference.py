"""Every staging, dimension, fact and aggregate job equals its reference SQL on the given tables."""

from __future__ import annotations

import pytest

from matchday.operators.warehouse_sql import REFERENCE_SQL
from matchday.plans import catalog as C
from tests.compare import diff, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_equals_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    spark_cols, spark_rows = rows_of_spark(getattr(C, f"{name}_job")(spark, root))
    duck_cols, duck_rows = rows_of_duck(duck(root), REFERENCE_SQL[name])
    assert spark_cols == duck_cols
    assert spark_rows == duck_rows, diff(spark_rows, duck_rows)
