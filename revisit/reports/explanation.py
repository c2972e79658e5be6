"""Model explainability reports: input contributions, ablation and coefficient rankings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revisit.columns import DAY, MODEL_INPUTS, LABEL, USER
from revisit.functions import sql
from revisit.functions.numeric import log_loss
from revisit.models.linear import MARGIN, LinearModel
from revisit.operators.lookup import Lookup
from revisit.operators.scoring import latest_margins
from revisit.operators.unpivot import cells, column_name

NUM_REASONS = 3


def top_contributions(
    features: DataFrame,
    audience: Lookup,
    model: LinearModel,
    num_reasons: int = NUM_REASONS,
) -> DataFrame:
    """Return the top contributions to the margin, by absolute value, per eligible user and day."""
    terms = list(zip(model.coefs, model.bounds))
    active_terms = [(coef, r) for coef, r in terms if coef] or terms[:1]
    names = [r.name for _, r in active_terms]
    contributions_sql = sql.array(
        f"{sql.number(coef)} * {r.scaled_sql()}" for coef, r in active_terms
    )
    index_cols = [f"at_{rank}" for rank in range(min(num_reasons, len(active_terms)))]

    def with_reasons(cleaned_df: DataFrame) -> DataFrame:
        df = cleaned_df.selectExpr(
            "*", f"{sql.double_array(names)} AS inputs", f"{contributions_sql} AS parts"
        )
        reason_structs = (
            f"struct({col} AS at, inputs[{col} - 1] AS input_value, parts[{col} - 1] AS contribution)"
            for col in index_cols
        )
        return _with_top_indices(df, index_cols).withColumn(
            "reasons", F.expr(sql.array(reason_structs))
        )

    return (
        latest_margins(features, audience, model, ["reasons"], with_reasons)
        .selectExpr(USER, DAY, "posexplode(reasons) AS (place, reason)")
        .select(
            USER,
            DAY,
            (F.col("place") + 1).alias("reason_rank"),
            F.element_at(F.lit(names), F.col("reason.at")).alias("feats"),
            "reason.input_value",
            "reason.contribution",
        )
        .filter("contribution != 0")
    )


def _with_top_indices(df: DataFrame, index_cols: Sequence[str]) -> DataFrame:
    """Add ``index_cols`` with the 1-based indices of the largest ``parts`` by absolute value.

    Repeatedly finding and masking the first maximum breaks ties by input order and is much
    cheaper than sorting every row's inputs.
    """
    df = df.withColumn("sizes", F.transform("parts", lambda x: F.abs(x)))
    for col in index_cols:
        before = f"slice(sizes, 1, {col} - 1)"
        after = f"slice(sizes, {col} + 1, size(sizes))"
        df = df.withColumn(col, F.expr("int(array_position(sizes, array_max(sizes)))"))
        df = df.withColumn("sizes", F.expr(f"concat({before}, array(-1D), {after})"))
    return df


def compute_ablation(labelled_df: DataFrame, model: LinearModel) -> DataFrame:
    """Compute the log loss increase and flipped predictions when each input is set to its mean.

    Coefficients alone are misleading, since a few bots can stretch an input's range and inflate
    its coefficient. The margin is linear, so all inputs are ablated in one pass without refitting.
    """
    names = [r.name for r in model.bounds]
    means_df = labelled_df.selectExpr(
        *(f"coalesce(avg({sql.name(name)}), 0D)" for name in names)
    )
    _, slopes = model.unscaled(model.bounds)
    mean = f"{sql.array(map(sql.number, means_df.first()))}[index]"
    slope = f"{sql.array(map(sql.number, slopes))}[index]"
    scored_df = model.with_margin(labelled_df).withColumn(
        "loss", log_loss(MARGIN, LABEL)
    )
    return (
        cells(scored_df, names, LABEL, MARGIN, "loss")
        .withColumn("frozen", F.expr(f"{MARGIN} + {slope} * ({mean} - value)"))
        .groupBy("index")
        .agg(
            column_name(names).alias("feats"),
            F.expr(f"{mean} AS mean_value"),
            F.expr("count(*) AS n_rows"),
            F.expr(f"count_if((frozen > 0) != ({MARGIN} > 0)) AS n_prediction_changed"),
            F.avg(log_loss("frozen", LABEL) - F.col("loss")).alias("loss_increase"),
        )
        .drop("index")
    )


def rank_coefficients(
    coefficients: DataFrame, inputs: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Rank coefficients by magnitude within each retrain and compare with the previous retrain."""
    input_order = F.array_position(F.lit(list(inputs)), F.col("feats"))
    rank_window = Window.partitionBy("retrain_date").orderBy(
        F.desc("abs_coef"), input_order
    )
    coef = F.col("coef")
    previous_coef = F.lag(coef).over(
        Window.partitionBy("feats").orderBy("retrain_date")
    )
    return coefficients.select(
        "retrain_date",
        "feats",
        "coef",
        "abs_coef",
        F.row_number().over(rank_window).alias("coef_rank"),
        (coef - previous_coef).alias("coef_change"),
        (F.signum(coef) * F.signum(previous_coef)).eqNullSafe(-1).alias("sign_flipped"),
    )
