import json
import math
import re
from dataclasses import replace

import pytest
from foldwright.models.experiment import Experiment
from foldwright.models.preprocessing import Inputs
from foldwright.schema import LABEL, ROW, SPLIT
from foldwright.sources.bucketed import BucketedTable
from tests.support import NO_BROADCAST, read_rows, settings


def test_fold_join_does_not_shuffle_bucketed_features(spark, tmp_path):
    def write_bucketed(df):
        plans.append(df.repartition(3, SPLIT, ROW)._jdf.queryExecution())
        return BucketedTable.write(df, f"{tmp_path}/a b", 3).read(spark)

    plans = []
    source_df = spark.range(300).selectExpr(
        f"id DIV 2 AS {ROW}",
        f"if(id % 2 = 0, 'train', 'test') AS {SPLIT}",
        f"int(id % 4 DIV 2) AS {LABEL}",
        "double(id) AS `Net.Weight, kg`",
        "string(id % 7) AS row_no",
    )
    with settings(spark, NO_BROADCAST):
        features_df = write_bucketed(source_df)
        assert sorted(features_df.collect()) == sorted(source_df.collect())
        Experiment(
            Inputs.all_of(features_df).gather(features_df), 2, [3], store=write_bucketed
        )
        fold_join_plan = spark._jvm.PythonSQLUtils.explainString(plans[1], "formatted")
        pruned_plan = (
            features_df.select("row_no")._jdf.queryExecution().executedPlan().toString()
        )
    assert "SortMergeJoin" in fold_join_plan
    assert not re.search(r"\) Exchange\nInput.*(_numbers|Weight)", fold_join_plan)
    assert "ReadSchema: struct<row_no:string>" in pruned_plan
    assert not spark.catalog.listTables()
