"""Save trained models and load them for later scoring."""

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from faultscope.sinks.folders import claim_output_path


def fit_or_load(
    fit: Callable[[DataFrame], PipelineModel | None],
    train_df: DataFrame,
    path: str,
    *,
    reuse: bool
) -> PipelineModel | None:
    """Load the model at ``path`` if ``reuse`` is set. Otherwise fit one and, unless it is None, overwrite ``path``."""
    if reuse:
        return PipelineModel.load(path)
    model = fit(train_df)
    if model is not None:
        model.write().overwrite().save(claim_output_path(train_df.sparkSession, path))
    return model
