"""Rule-based sentiment scoring against a word list, as DataFrame expressions.

The word list is a table ``(token, valence, kind)``: ``word`` rows carry a
valence, ``booster``, ``dampener`` and ``negator`` rows modify the word after
them. Scoring a text:

1. split the cleaned text on whitespace runs and drop one-character tokens;
2. each ``word`` token is a hit with its valence v;
3. for k = 1, 2, 3 look at the token k places earlier: a booster adds
   0.293 x (1, 0.95, 0.9)[k] in the sign of the running v, a dampener subtracts
   it; a negator then multiplies v by -0.74;
4. if ``but`` occurs, hits before its first occurrence count 0.5 v and hits
   after it 1.5 v;
5. with S the sum, the score is S / sqrt(S^2 + 15) rounded to four places
   (0 without hits).

The constants are those of the published rule-based analyser (Hutto and
Gilbert, ICWSM 2014). Everything runs in one projection over the token array:
no per-row Python and, for word lists of bounded size, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.lookup import annotate_tokens
from threadlens.functions.text import split_whitespace

# Rule constants of the analyser: booster step, its decay with distance (1, 2
# and 3 tokens back), the negation factor, the "but" weights and the
# normalisation constant.
BOOSTER_STEP = 0.293
BOOSTER_DECAY = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
NORMALIZE_ALPHA = 15.0


def scoring_tokens(clean: Column) -> Column:
    """Tokens the scorer reads: whitespace split, one-character tokens dropped."""
    return F.filter(split_whitespace(clean), lambda t: F.length(t) > 1)


def first_but(ann: Column) -> Column:
    """1-based position of the first ``but`` token, 0 if none."""
    return F.array_position(F.transform(ann, lambda a: a["tok"]), "but")


def compound_from_annotated(ann: Column, but_at: Column) -> Column:
    """Score from an array of struct(tok, valence, kind) in token order.

    ``ann`` and ``but_at`` should be column references; both are read inside
    the per-token lambda.
    """

    def hit(a: Column, i: Column) -> Column:
        # A word row without a valence adds nothing, like a token off the list.
        v = F.coalesce(a["valence"], F.lit(0.0))
        for k, decay in enumerate(BOOSTER_DECAY, start=1):
            kind = F.get(ann, i - k)["kind"]
            step = (
                F.when(kind == "booster", BOOSTER_STEP * decay)
                .when(kind == "dampener", -BOOSTER_STEP * decay)
                .otherwise(0.0)
            )
            v = (v + step * F.signum(v)) * F.when(kind == "negator", NEGATION_FACTOR).otherwise(1.0)
        weight = (
            F.when(but_at == 0, 1.0)
            .when(i < but_at - 1, BEFORE_BUT)
            .otherwise(AFTER_BUT)
        )
        return F.when(a["kind"] == "word", v * weight).otherwise(0.0)

    total = F.aggregate(F.transform(ann, hit), F.lit(0.0), lambda acc, x: acc + x)
    return F.round(total / F.sqrt(total * total + NORMALIZE_ALPHA), 4)


def score_text(
    df: DataFrame,
    clean_col: str,
    lexicon: DataFrame,
    row_id: str,
    out_col: str = "sentiment",
) -> DataFrame:
    """Add ``out_col`` (float): the score of ``clean_col`` against ``lexicon``.

    ``row_id`` must be unique per row (it is used only when the lexicon is too
    long to ship inside the plan). A null text scores 0.
    """
    tok = "_sent_tokens"
    words = lexicon.select("token", "valence", "kind")
    with_tokens = df.withColumn(tok, F.coalesce(scoring_tokens(F.col(clean_col)), F.array().cast("array<string>")))
    ann = annotate_tokens(with_tokens, row_id, tok, words, "token", ["valence", "kind"], "_sent_ann")
    ann = ann.withColumn("_sent_but", first_but(F.col("_sent_ann")))
    score = compound_from_annotated(F.col("_sent_ann"), F.col("_sent_but")).cast("float")
    return ann.withColumn(out_col, score).drop(tok, "_sent_ann", "_sent_but")
