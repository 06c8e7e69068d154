"""The activity features of the like model as one reusable ``pyspark.ml`` stage.

``ActivityFeatures`` learns per-user statistics from labelled training rows; the fitted
``ActivityFeaturesModel`` adds them and the post length to any rows, fills what is missing
and leaves out the columns that the caller does not want. Each feature has a switch. Both
work in a ``Pipeline`` and can be saved and loaded.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable,
                             MLReader, MLWritable, MLWriter)
from pyspark.sql import DataFrame, functions as F

from feedwise.functions.text import text_length
from feedwise.operators.activity import user_activity_stats
from feedwise.session import checkpoint_dir

SWITCHES = {
    "user_avg_actions_per_day": "labelled rows of a user per active day",
    "user_target_ratio": "a user's share of all training rows",
    "user_like_ratio": "the share of a user's labelled rows with target 1",
    "text_length": "length of the post in code points, as the column length",
}
DROPPED = ("text", "user_id", "post_id", "timestamp", "country", "action")


class _FeatureParams(Params):
    """A switch for each feature, all on by default, and the columns to drop."""

    user_avg_actions_per_day, user_target_ratio, user_like_ratio, text_length = (
        Param(Params._dummy(), name, doc, TypeConverters.toBoolean) for name, doc in SWITCHES.items())
    drop_columns = Param(Params._dummy(), "drop_columns", "columns left out of the result", TypeConverters.toListString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(drop_columns=list(DROPPED), **dict.fromkeys(SWITCHES, True))

    def statistics(self) -> list[str]:
        """The user statistics that are switched on."""
        return [name for name in SWITCHES if name != "text_length" and self.getOrDefault(name)]


class ActivityFeatures(Estimator, _FeatureParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns user statistics from rows with user_id, timestamp and target."""

    @keyword_only
    def __init__(self, *, user_avg_actions_per_day: bool = True, user_target_ratio: bool = True, user_like_ratio: bool = True,
                 text_length: bool = True, drop_columns: list[str] = list(DROPPED)) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, rows: DataFrame) -> "ActivityFeaturesModel":
        checkpoint_dir(rows.sparkSession)
        stats = user_activity_stats(rows).select("user_id", *self.statistics())
        # Every transform reads the statistics, so they are kept out of the lineage of later jobs.
        return self._copyValues(ActivityFeaturesModel(stats.checkpoint()))


class ActivityFeaturesModel(Model, _FeatureParams, MLWritable, MLReadable):
    """Adds the features to rows with user_id and text, or with a length already counted.

    A user whom training did not see gets 0, and so does a null text; other nulls become 0, or '0' in string
    columns, except in ``target``. Columns come out in the order of their names.
    """

    def __init__(self, stats: DataFrame) -> None:
        super().__init__()
        self.stats = stats

    def _transform(self, rows: DataFrame) -> DataFrame:
        names = self.statistics()
        out = rows.drop(*SWITCHES)
        if names:
            out = out.join(self.stats, "user_id", "left")
        if not self.getOrDefault("text_length"):
            out = out.drop("length")
        elif "length" not in rows.columns:
            out = out.withColumn("length", text_length(F.col("text")).cast("int"))
        out = out.drop(*self.getOrDefault("drop_columns"))
        filled = [c for c in out.columns if c != "target"]
        return out.fillna(0, subset=filled).fillna("0", subset=filled).select(sorted(out.columns)) if filled else out

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader(cls)


class _Writer(MLWriter):
    def __init__(self, model: ActivityFeaturesModel) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.stats.write.parquet(f"{path}/user_stats")


class _Reader(MLReader):
    def __init__(self, kind: type) -> None:
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> ActivityFeaturesModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = self.kind(self.sparkSession.read.parquet(f"{path}/user_stats"))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
