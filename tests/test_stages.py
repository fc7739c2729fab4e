from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC

from foldwright.features.synthesis import REDUCED_FEATURES
from foldwright.stages import FeatureSynthesizer, InputAssembler
from tests.support import collect_ordered, table


def test_stages_work_after_mllib_pipeline_save_and_load(spark, tmp_path):
    train_rows = [
        (f"{'AB'[n % 2]}/{n:04}/{'LR'[n % 3 == 0]}", float(n % 3 == 0))
        for n in range(90)
    ]
    stages = [
        FeatureSynthesizer(["label"], REDUCED_FEATURES.lean()),
        InputAssembler(["label"]),
        LinearSVC(maxIter=5),
    ]
    Pipeline(stages=stages).fit(
        table(spark, "seat string, label double", train_rows)
    ).save(f"{tmp_path}/model")

    test_df = table(spark, "seat string", [("A/0050/R",), ("B/0051/L",)])
    assert collect_ordered(
        PipelineModel.load(f"{tmp_path}/model").transform(test_df), "prediction"
    ) == [1, 0]
