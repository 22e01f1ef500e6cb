"""Helpers for collecting stage metrics from Spark's status store."""


def run_with_stage_metrics(spark, action):
    """Call ``action`` and return its result and the metrics of the stages it ran."""
    context = spark.sparkContext._jsc.sc()

    def iter_stages():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )

    spark.range(1).count()
    baseline_stage_id = iter_stages().next().stageId()
    result = action()
    newest_first = iter_stages()
    stages = []
    while (
        newest_first.hasNext()
        and (stage := newest_first.next()).stageId() > baseline_stage_id
    ):
        stages.append(stage)
    return result, stages


def shuffled_rows(stages):
    return sum(stage.shuffleWriteRecords() for stage in stages)


def shuffled_bytes(stages):
    return sum(stage.shuffleWriteBytes() for stage in stages)
