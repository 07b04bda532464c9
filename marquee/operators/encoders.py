"""Feature encoders and scalers as ``pyspark.ml`` stages that can be fitted and saved.

Fitted state that is small (a token vocabulary, three quantiles per column) is
kept in stage params and saved in the stage metadata; a fitted table that grows
with the data (company popularity counts) is written as Parquet beside it.
"""

from __future__ import annotations


from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable,
                             DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.genres import GENRES, genre_column
from marquee.functions.parsing import split_tokens
from marquee.operators.crew import tier_of

_EXCLUDED_TOKENS = ["NA", ""]


def token_array(col: str, sep: str = ",") -> F.Column:
    """Distinct trimmed items of a list cell, without empty items and ``NA``."""
    items = split_tokens(col, sep)
    return F.array_distinct(F.filter(items, lambda x: ~x.isin(*_EXCLUDED_TOKENS)))


class _ListParams(Params):
    inputCol = Param(Params._dummy(), "inputCol", "list column to encode", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "output column", TypeConverters.toString)
    separator = Param(Params._dummy(), "separator", "item separator", TypeConverters.toString)
    dropInput = Param(Params._dummy(), "dropInput", "drop the list column", TypeConverters.toBoolean)


class MultiHotFixed(Transformer, _ListParams, DefaultParamsReadable, DefaultParamsWritable):
    """One 0/1 int column per token of a fixed vocabulary (default: the 22 model genres).

    A token matches an item exactly (case-sensitive), so ``Musical`` does not set
    ``Music``; tokens outside the vocabulary and ``NA`` add nothing.
    """

    vocabulary = Param(Params._dummy(), "vocabulary", "tokens in column order", TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCol: str = "genre", vocabulary: list[str] | None = None,
                 separator: str = ",", dropInput: bool = True):
        super().__init__()
        self._setDefault(inputCol="genre", vocabulary=list(GENRES), separator=",", dropInput=True,
                         outputCol="")
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        col = self.getOrDefault(self.inputCol)
        # A column of its own, so that the list is split once and not for every token of the vocabulary.
        split = dataset.withColumn("_mh_tokens", token_array(col, self.getOrDefault(self.separator)))
        flags = {genre_column(g): F.coalesce(F.array_contains("_mh_tokens", g), F.lit(False)).cast("int")
                 for g in self.getOrDefault(self.vocabulary)}
        out = split.withColumns(flags).drop("_mh_tokens")
        return out.drop(col) if self.getOrDefault(self.dropInput) else out


class MultiHotLearned(Estimator, _ListParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the sorted distinct tokens of a list column; the model emits an array<int> of flags."""

    @keyword_only
    def __init__(self, inputCol: str = "genre", outputCol: str = "flags", separator: str = ","):
        super().__init__()
        self._setDefault(inputCol="genre", outputCol="flags", separator=",", dropInput=False)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> "MultiHotLearnedModel":
        col = self.getOrDefault(self.inputCol)
        tokens = dataset.select(F.explode(token_array(col, self.getOrDefault(self.separator))).alias("t"))
        # The vocabulary is model state: one entry per distinct token, sorted by code point.
        vocab = sorted(r["t"] for r in tokens.distinct().collect())
        return MultiHotLearnedModel(inputCol=col, outputCol=self.getOrDefault(self.outputCol),
                                    separator=self.getOrDefault(self.separator), vocabulary=vocab)


class MultiHotLearnedModel(Model, _ListParams, DefaultParamsReadable, DefaultParamsWritable):
    vocabulary = Param(Params._dummy(), "vocabulary", "learned tokens in order", TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCol: str = "genre", outputCol: str = "flags", separator: str = ",",
                 vocabulary: list[str] | None = None):
        super().__init__()
        self._setDefault(inputCol="genre", outputCol="flags", separator=",", vocabulary=[], dropInput=False)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        tokens = token_array(self.getOrDefault(self.inputCol), self.getOrDefault(self.separator))
        vocab = F.array(*[F.lit(v) for v in self.getOrDefault(self.vocabulary)])
        flags = F.transform(vocab, lambda v: F.coalesce(F.array_contains(tokens, v), F.lit(False)).cast("int"))
        return dataset.withColumn(self.getOrDefault(self.outputCol), flags)


class RobustScaler(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """``(x - median) / (q75 - q25)`` per column, quartiles interpolated; a zero range divides by 1.

    ``exact=True`` uses ``percentile`` (a map of distinct values per column, so
    bounded for years, durations and ratings); ``exact=False`` uses
    ``percentile_approx`` for columns with many distinct values.
    """

    inputCols = Param(Params._dummy(), "inputCols", "columns to scale", TypeConverters.toListString)
    outputSuffix = Param(Params._dummy(), "outputSuffix", "suffix of scaled columns", TypeConverters.toString)
    exact = Param(Params._dummy(), "exact", "exact quantiles", TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, outputSuffix: str = "_scaled", exact: bool = True):
        super().__init__()
        self._setDefault(inputCols=[], outputSuffix="_scaled", exact=True)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> "RobustScalerModel":
        cols = self.getOrDefault(self.inputCols)
        stats = quantile_table(dataset, cols, exact=self.getOrDefault(self.exact))
        row = stats.first()
        medians = [float(row[f"{c}__q"][1]) if row[f"{c}__q"] else 0.0 for c in cols]
        scales = []
        for c in cols:
            q = row[f"{c}__q"]
            r = float(q[2] - q[0]) if q else 1.0
            scales.append(r if r != 0 else 1.0)
        return RobustScalerModel(inputCols=cols, outputSuffix=self.getOrDefault(self.outputSuffix),
                                 medians=medians, scales=scales)


def quantile_table(df: DataFrame, cols: list[str], probs=(0.25, 0.5, 0.75), exact: bool = True,
                   accuracy: int = 10000) -> DataFrame:
    """One row with ``<col>__q`` = array of the requested quantiles of each column's non-null values."""
    p = F.array(*[F.lit(float(x)) for x in probs])
    if exact:
        aggs = [F.percentile(F.col(c).cast("double"), p).alias(f"{c}__q") for c in cols]
    else:
        aggs = [F.percentile_approx(F.col(c).cast("double"), p, accuracy).alias(f"{c}__q") for c in cols]
    return df.agg(*aggs)


class RobustScalerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    inputCols = Param(Params._dummy(), "inputCols", "columns to scale", TypeConverters.toListString)
    outputSuffix = Param(Params._dummy(), "outputSuffix", "suffix of scaled columns", TypeConverters.toString)
    medians = Param(Params._dummy(), "medians", "fitted medians", TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "fitted interquartile ranges", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols=None, outputSuffix="_scaled", medians=None, scales=None):
        super().__init__()
        self._setDefault(inputCols=[], outputSuffix="_scaled", medians=[], scales=[])
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getOrDefault(self.inputCols)
        sfx = self.getOrDefault(self.outputSuffix)
        med, sc = self.getOrDefault(self.medians), self.getOrDefault(self.scales)
        return dataset.withColumns({
            f"{c}{sfx}": (F.col(c).cast("double") - F.lit(m)) / F.lit(s) for c, m, s in zip(cols, med, sc)})


class FrequencyTier(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns per-value row counts of a column on training rows and their right-closed tiers."""

    inputCol = Param(Params._dummy(), "inputCol", "column to count", TypeConverters.toString)
    edges = Param(Params._dummy(), "edges", "right-closed tier edges", TypeConverters.toListInt)
    countCol = Param(Params._dummy(), "countCol", "output count column", TypeConverters.toString)
    tierCol = Param(Params._dummy(), "tierCol", "output tier column", TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol="production_company", edges=None, countCol="company_train_count",
                 tierCol="company_tier"):
        super().__init__()
        self._setDefault(inputCol="production_company", edges=[0, 1, 5, 20, 50, 500],
                         countCol="company_train_count", tierCol="company_tier")
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> "FrequencyTierModel":
        col = self.getOrDefault(self.inputCol)
        cnt = self.getOrDefault(self.countCol)
        table = (dataset.where(F.col(col).isNotNull()).groupBy(col)
                 .agg(F.count(F.lit(1)).cast("bigint").alias(cnt)))
        table = table.withColumn(self.getOrDefault(self.tierCol), tier_of(cnt, self.getOrDefault(self.edges)))
        model = FrequencyTierModel(inputCol=col, edges=self.getOrDefault(self.edges), countCol=cnt,
                                   tierCol=self.getOrDefault(self.tierCol))
        model.table = table
        return model


class FrequencyTierModel(Model, DefaultParamsReadable, MLWritable, MLReadable):
    """Applies fitted counts and tiers by a left join; unseen or null values get nulls."""

    inputCol = Param(Params._dummy(), "inputCol", "column to count", TypeConverters.toString)
    edges = Param(Params._dummy(), "edges", "right-closed tier edges", TypeConverters.toListInt)
    countCol = Param(Params._dummy(), "countCol", "output count column", TypeConverters.toString)
    tierCol = Param(Params._dummy(), "tierCol", "output tier column", TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol="production_company", edges=None, countCol="company_train_count",
                 tierCol="company_tier"):
        super().__init__()
        self._setDefault(inputCol="production_company", edges=[0, 1, 5, 20, 50, 500],
                         countCol="company_train_count", tierCol="company_tier")
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})
        self.table: DataFrame | None = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.join(self.table, self.getOrDefault(self.inputCol), "left")

    def write(self) -> MLWriter:
        return _TableModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TableModelReader(cls)


class _TableModelWriter(MLWriter):
    def __init__(self, instance):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession)
        self.instance.table.write.mode("overwrite").parquet(f"{path}/data")


class _TableModelReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str):
        spark = SparkSession.active()
        metadata = DefaultParamsReader.loadMetadata(path, spark.sparkContext)
        instance = self.cls()
        DefaultParamsReader.getAndSetParams(instance, metadata)
        instance.table = spark.read.parquet(f"{path}/data")
        return instance


class FrequencyCounter(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns, per input column, how many training rows hold each whole value.

    The model adds one count column per input; a value unseen in training (or a
    null) counts ``unseenValue`` (default 0).  The count tables grow with the
    data, so they are applied by joins and saved as Parquet beside the stage.
    """

    inputCols = Param(Params._dummy(), "inputCols", "columns to count", TypeConverters.toListString)
    outputCols = Param(Params._dummy(), "outputCols", "count columns", TypeConverters.toListString)
    unseenValue = Param(Params._dummy(), "unseenValue", "count for unseen values", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, unseenValue=0.0):
        super().__init__()
        self._setDefault(inputCols=[], outputCols=[], unseenValue=0.0)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> "FrequencyCounterModel":
        model = FrequencyCounterModel(inputCols=self.getOrDefault(self.inputCols),
                                      outputCols=self.getOrDefault(self.outputCols),
                                      unseenValue=self.getOrDefault(self.unseenValue))
        model.tables = [
            dataset.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).cast("double").alias(o))
            for c, o in zip(self.getOrDefault(self.inputCols), self.getOrDefault(self.outputCols))]
        return model


class FrequencyCounterModel(Model, MLWritable, MLReadable):
    inputCols = Param(Params._dummy(), "inputCols", "columns to count", TypeConverters.toListString)
    outputCols = Param(Params._dummy(), "outputCols", "count columns", TypeConverters.toListString)
    unseenValue = Param(Params._dummy(), "unseenValue", "count for unseen values", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, unseenValue=0.0):
        super().__init__()
        self._setDefault(inputCols=[], outputCols=[], unseenValue=0.0)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})
        self.tables: list[DataFrame] = []

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = dataset
        fill = float(self.getOrDefault(self.unseenValue))
        for c, o, table in zip(self.getOrDefault(self.inputCols), self.getOrDefault(self.outputCols), self.tables):
            out = out.join(table, c, "left").withColumn(o, F.coalesce(F.col(o), F.lit(fill)))
        return out

    def write(self) -> MLWriter:
        return _CounterWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _CounterReader(cls)


class _CounterWriter(MLWriter):
    def __init__(self, instance):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession)
        for i, table in enumerate(self.instance.tables):
            table.write.mode("overwrite").parquet(f"{path}/data/{i}")


class _CounterReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str):
        spark = SparkSession.active()
        metadata = DefaultParamsReader.loadMetadata(path, spark.sparkContext)
        instance = self.cls()
        DefaultParamsReader.getAndSetParams(instance, metadata)
        instance.tables = [spark.read.parquet(f"{path}/data/{i}")
                           for i in range(len(instance.getOrDefault(instance.inputCols)))]
        return instance


def sparse_multi_hot(df: DataFrame, input_col: str, output_col: str, sep: str = ",", min_df: float = 1.0,
                     vocab_size: int = 1 << 18):
    """Fit a binary ``CountVectorizer`` on the distinct trimmed items of a list column.

    For wide vocabularies (director or cast names) a dense array per row would be
    mostly zeros; the fitted model emits a sparse 0/1 vector instead, indexed by
    item frequency.  Returns ``(fitted model, transformed DataFrame)``.  Every item gets
    its place: more than ``vocab_size`` items that ``min_df`` lets in raise an error instead of dropping the rare ones.
    """
    from pyspark.ml.feature import CountVectorizer
    tokens_col = f"_{output_col}_tokens"
    with_tokens = df.withColumn(tokens_col, F.coalesce(token_array(input_col, sep), F.array().cast("array<string>")))
    model = CountVectorizer(inputCol=tokens_col, outputCol=output_col, binary=True, minDF=min_df,
                            vocabSize=vocab_size).fit(with_tokens)
    if len(model.vocabulary) == vocab_size:
        # A limit of 1 or more counts rows, a smaller one is a share of them.
        least = min_df if min_df >= 1 else min_df * with_tokens.count()
        held = with_tokens.select(F.explode(F.array_distinct(tokens_col)).alias("item")).groupBy("item").count()
        wanted = held.where(F.col("count") >= least).count()
        if wanted > vocab_size:
            raise ValueError(f"{input_col!r} has {wanted} items in {min_df} or more rows; vocab_size allows {vocab_size}")
    return model, model.transform(with_tokens).drop(tokens_col)
