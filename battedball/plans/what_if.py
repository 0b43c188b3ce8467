"""Sensitivity analysis: how predictions change as one request input is swept over its range."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from battedball.domain import SUPPORTED_PITCH_TYPES, REQUEST_RANGES
from battedball.functions.arrays import constant
from battedball.models.explain import with_coarse_inputs
from battedball.models.outcome_model import OutcomeModel
from battedball.operators.features import COMBINED_COLUMNS
from battedball.operators.requests import deduplicate_requests, derive_request_features
from battedball.plans.workspace import Workspace
from battedball.session import materialize
from battedball.sources.files import Location
from battedball.sources.tables import create_local_dataframe

INPUTS = (*REQUEST_RANGES, "pitch_type")
NUM_STEPS = 11
_STEP_SCHEMA = "input_name STRING, step_no INT, input_value DOUBLE, input_text STRING"


def run(
    requests: DataFrame,
    model_paths: Sequence[Location],
    workspace: Workspace,
    inputs: Sequence[str] = INPUTS,
) -> DataFrame:
    """Run the sweep with the first model that loads, then write and return the report."""
    report = materialize(sweep(requests, OutcomeModel.load(*model_paths), inputs))
    workspace.report("what_if", report)
    return report


def sweep(
    requests: DataFrame, model: OutcomeModel, inputs: Sequence[str] = INPUTS
) -> DataFrame:
    """Compute the mean probability and top-1 prediction count per input, step and outcome.

    Each step overrides one input in every deduplicated request and recomputes the features.
    Variants are generated and scored in their request's partition, so only partial aggregates are
    shuffled. Steps that no tree can distinguish for any request are scored only once.
    """
    step_groups = _alike_steps(requests.sparkSession, model, inputs)
    first_steps = [
        {"group_no": group_no, **group[0]} for group_no, group in enumerate(step_groups)
    ]
    representative_steps = constant(
        first_steps, f"ARRAY<STRUCT<group_no INT, {_STEP_SCHEMA}>>"
    )
    equivalent_steps = constant(step_groups, f"ARRAY<ARRAY<STRUCT<{_STEP_SCHEMA}>>>")[
        F.col("group_no")
    ]
    # Set the count explicitly, or Spark sizes partitions for the requests, not the exploded variants.
    num_partitions = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = requests.select("request_id", *INPUTS).repartition(
        num_partitions, "request_id"
    )
    variants = deduplicate_requests(repartitioned_df).select(
        "*", F.inline(representative_steps)
    )
    outcome_aggs = (
        F.struct(
            F.lit(label).alias("outcome"),
            F.avg(F.col("probabilities")[label_index]).alias("mean_probability"),
            F.count_if(F.col("predicted") == label).alias("predicted_count"),
        )
        for label_index, label in enumerate(model.labels)
    )
    step_cols = ["input_name", "step_no"]
    value_cols = ["input_value", "input_text"]
    return (
        model.score(_features_at_step(variants, inputs))
        .groupBy("group_no")
        .agg(
            F.count("*").alias("request_count"),
            F.array(*outcome_aggs).alias("outcomes"),
        )
        .select("*", F.inline(equivalent_steps))
        .select("*", F.inline("outcomes"))
        .select(
            *step_cols,
            "outcome",
            *value_cols,
            "request_count",
            "mean_probability",
            "predicted_count",
        )
    )


def _features_at_step(variants: DataFrame, inputs: Sequence[str]) -> DataFrame:
    overrides = {
        name: F.when(
            F.col("input_name") == name, F.col(_value_column_name(name))
        ).otherwise(F.col(name))
        for name in inputs
    }
    return derive_request_features(variants.withColumns(overrides))


def _alike_steps(
    spark: SparkSession, model: OutcomeModel, inputs: Sequence[str]
) -> list[list[dict]]:
    """Group each input's steps whose features fall on the same side of every split threshold.

    When an input is combined with another, the side depends on the request, so each of its steps
    gets its own group.
    """
    steps_df = create_local_dataframe(
        spark,
        (s for name in dict.fromkeys(inputs) for s in _iter_steps(name)),
        _STEP_SCHEMA,
    )
    null_inputs = {
        name: F.lit(None).cast(steps_df.schema[_value_column_name(name)].dataType)
        for name in INPUTS
    }
    binned_df = with_coarse_inputs(
        model, _features_at_step(steps_df.withColumns(null_inputs), inputs)
    )
    step_groups = {}
    for step, binned_inputs in binned_df.select(
        F.struct(*steps_df.columns), "inputs"
    ).collect():
        group_key = (
            step.step_no
            if step.input_name in COMBINED_COLUMNS
            else tuple(binned_inputs)
        )
        step_groups.setdefault((step.input_name, group_key), []).append(step.asDict())
    return list(step_groups.values())


def _value_column_name(name: str) -> str:
    return "input_value" if name in REQUEST_RANGES else "input_text"


def _iter_steps(name: str) -> Iterator[dict]:
    if name not in INPUTS:
        raise ValueError(f"{name} is no input of the entry form")
    values = SUPPORTED_PITCH_TYPES
    if name in REQUEST_RANGES:
        low, high = REQUEST_RANGES[name]
        values = [
            round(low + (high - low) * step / (NUM_STEPS - 1), 2)
            for step in range(NUM_STEPS)
        ]
    for step_no, value in enumerate(values):
        yield {"input_name": name, "step_no": step_no, _value_column_name(name): value}
