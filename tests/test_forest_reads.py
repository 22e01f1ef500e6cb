"""Cache read volume during random forest training."""

from kinwatch.functions.features import profile_input_names
from kinwatch.operators.forest import fit_forest
from kinwatch.settings import ModelSettings
from tests.costs import run_with_stage_metrics

N_EXAMPLES = 4000


def test_reads_each_example_once_per_tree_level(spark):
    examples = spark.range(N_EXAMPLES).selectExpr(
        "id AS node_id",
        "int(pmod(hash(id, 1), 100) > 80) AS label",
        "transform(sequence(1, 17), n -> float(pmod(hash(id, n), 100))) AS features",
        "1D AS pagerank",
    )
    _, stages = run_with_stage_metrics(
        spark, lambda: fit_forest(examples, inputs=profile_input_names(17))
    )
    assert max(stage.inputBytes() for stage in stages) < 600 * N_EXAMPLES


def test_task_input_size_stays_bounded_as_example_count_grows(spark, monkeypatch):
    monkeypatch.setattr(
        "kinwatch.operators.forest._MAX_EXAMPLES_PER_TASK", N_EXAMPLES // 8
    )

    def measure_bytes_per_task(n_examples):
        examples = spark.range(n_examples).selectExpr(
            "id AS node_id",
            "int(id % 5 = 0) AS label",
            "array_repeat(float(id % 100), 17) AS features",
            "1D AS pagerank",
        )
        # The first tree level populates the cache; the second is the first to read it.
        settings = ModelSettings(max_depth=2)
        _, stages = run_with_stage_metrics(
            spark, lambda: fit_forest(examples, settings, profile_input_names(17))
        )
        return max(stage.inputBytes() / stage.numTasks() for stage in stages)

    assert (
        0
        < measure_bytes_per_task(3 * N_EXAMPLES)
        < 1.2 * measure_bytes_per_task(N_EXAMPLES)
    )
