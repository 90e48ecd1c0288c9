"""Fitted transforms: medians, category codes, one-hot columns and scaling.

Fitting is an aggregation whose small result (a median, a vocabulary, a
mean and deviation per feature) is the only thing that reaches the driver;
applying it is a projection or a join against that small result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.operators import quantiles
from leadflow.schema import ABSENT_CATEGORY_TOKENS, CATEGORY_COLUMNS, UNKNOWN


def present(c: Column) -> Column:
    """The value unless NULL or NaN."""
    return F.when(~(c.isNull() | F.isnan(c)), c)


def exact_median(df: DataFrame, column: str) -> Column:
    """The exact median of the column's non-null, non-NaN values, as a literal.

    Computed once (fitted state); it stays distributed however many
    distinct values the column has.
    """
    return F.lit(quantiles.exact_median(df, column)).cast("double")


def impute_with_median(df: DataFrame, column: str = "response_time_hours",
                       median: Column | float | None = None) -> DataFrame:
    """Fill NULL/NaN values with the median, keeping a flag and the median itself."""
    m = exact_median(df, column) if median is None else (
        median if isinstance(median, Column) else F.lit(median))
    c = F.col(column)
    missing = c.isNull() | F.isnan(c)
    return df.withColumns({column: F.when(missing, m).otherwise(c), "was_missing": missing,
                           "median": m})


def stored_category(c: Column) -> Column:
    """A stored category value: NULL becomes 'Unknown', any text is kept as is."""
    return F.coalesce(c, F.lit(UNKNOWN))


def request_category(c: Column) -> Column:
    """A request's category: NULL, 'None' and 'nan' read as 'Unknown'."""
    return F.when(c.isNull() | c.isin(*ABSENT_CATEGORY_TOKENS), F.lit(UNKNOWN)).otherwise(c)


def label_code_vocabulary(df: DataFrame, columns: list[str] | None = None,
                          value_of=stored_category) -> DataFrame:
    """Codes 0..n-1 per column for its distinct values in code-point order.

    The five columns are stacked into (column_name, value) pairs and counted
    in one aggregation; ranking runs over the distinct values only.
    """
    columns = columns or CATEGORY_COLUMNS
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), value_of(F.col(c)).alias("value"))
        for c in columns])).alias("p")).select("p.*")
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("leads"))
    w = Window.partitionBy("column_name").orderBy("value")
    return counts.select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("code"),
                         "leads")


def apply_label_codes(df: DataFrame, vocabulary: DataFrame, columns: list[str] | None = None,
                      value_of=request_category) -> DataFrame:
    """Replace each category column with its code; an unseen value gets 0.

    One join per column against that column's part of the vocabulary; the
    vocabulary holds one row per distinct value, so adaptive execution
    broadcasts it when its measured size is small.
    """
    columns = columns or CATEGORY_COLUMNS
    out = df
    for c in columns:
        vocab = vocabulary.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_code_{c}"))
        out = (out.withColumn(f"_k_{c}", value_of(F.col(c)))
               .join(vocab, F.col(f"_k_{c}") == F.col(f"_v_{c}"), "left")
               .withColumn(c, F.coalesce(F.col(f"_code_{c}"), F.lit(0)))
               .drop(f"_k_{c}", f"_v_{c}", f"_code_{c}"))
    return out


def one_hot_values(df: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Sorted distinct non-null values per column (the fitted one-hot vocabulary)."""
    pairs = (df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("p"))
        .select("p.*").where(F.col("value").isNotNull()).distinct())
    values: dict[str, list[str]] = {c: [] for c in columns}
    for row in pairs.collect():
        values[row.column_name].append(row.value)
    return {c: sorted(v) for c, v in values.items()}


def one_hot(df: DataFrame, columns: list[str], values: dict[str, list[str]]) -> DataFrame:
    """Replace each column with one 0/1 column per value, named ``column_value``.

    NULL sets every column of its group to 0; none is dropped.
    """
    keep = [c for c in df.columns if c not in columns]
    taken = {c.lower() for c in keep}
    dummies = []
    for c in columns:
        for v in values[c]:
            name = one_hot_name(f"{c}_{v}", taken)
            dummies.append(F.when(F.col(c) == F.lit(v), 1).otherwise(0).alias(name))
    return df.select(*[F.col(f"`{c}`") for c in keep], *dummies)


def one_hot_name(name: str, taken: set[str]) -> str:
    """``name``, or ``name__2``, ``name__3``... if it clashes ignoring case.

    Spark resolves column names case-insensitively by default, so values such
    as 'Website' and 'website' need distinct column names.
    """
    candidate, k = name, 1
    while candidate.lower() in taken:
        k += 1
        candidate = f"{name}__{k}"
    taken.add(candidate.lower())
    return candidate


def fit_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact interpolated medians of each column over the fit rows."""
    found = quantiles.exact_quantiles(df, columns, [0.5])
    return {c: found[c][0] for c in columns}


def fit_scaling(df: DataFrame, columns: list[str], medians: dict[str, float | None]
                ) -> dict[str, tuple[float | None, float]]:
    """Mean and population deviation of each median-imputed column; 0 becomes 1."""
    filled = {c: F.coalesce(present(F.col(c).cast("double")), F.lit(medians[c]).cast("double"))
              for c in columns}
    row = df.agg(*[x for c in columns for x in (F.avg(filled[c]).alias(f"m_{c}"),
                                                F.stddev_pop(filled[c]).alias(f"s_{c}"))]).first()
    out = {}
    for c in columns:
        std = row[f"s_{c}"]
        out[c] = (row[f"m_{c}"], 1.0 if std is None or std == 0 else std)
    return out


def standardized(columns: list[str], medians: dict[str, float | None],
                 scaling: dict[str, tuple[float | None, float]]) -> dict[str, Column]:
    """(median-imputed x - mean) / std per column, from fitted state."""
    out = {}
    for c in columns:
        mean, std = scaling[c]
        x = F.coalesce(present(F.col(c).cast("double")), F.lit(medians[c]).cast("double"))
        out[c] = (x - F.lit(mean).cast("double")) / F.lit(std)
    return out
