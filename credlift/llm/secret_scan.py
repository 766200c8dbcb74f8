"""Secrets in texts: a wide search for candidates, then a random forest that drops false alarms.

Candidates are all values assigned to a name that speaks of a secret, long runs of key-like
characters with a digit, and keys with a known beginning.  The forest judges them by their
length, how their characters change in kind, how much of them dictionary words cover, and
by the path and the words around them.  It is trained from labelled findings.  Everything
runs as DataFrame functions and MLlib, inside the JVM.

Null and empty texts have no findings.  A null path counts as empty.  Repeated rows give
repeated findings.  Positions count characters from zero.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SECRET_WORDS = "key|secret|token|password|passwd|pwd|credential|auth|bearer|private"
_KEY_BEGINNINGS = "AKIA|ASIA|AIza|gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|npm_|hf_"
# Where a value assigned to a secret's name begins; the short look back spares most places the long one.
_ASSIGNED = (r"""(?<=[=:>][ \t]{0,4}["'`]?)"""
             rf"""(?<=(?i:{_SECRET_WORDS})[A-Za-z0-9_-]{{0,20}}["'`]?\]?[ \t]{{0,4}}(?:=|:|:=|=>)[ \t]{{0,4}}["'`]?)""")
_SIGN, _QUOTED = r"(?::=|=>|=|:)", "|".join(rf"{q}[^{q}\\\n]*+(?:\\.[^{q}\\\n]*+)*+{q}" for q in "\"'`")
_NEAR_VALUE = rf"""(?i:{_SECRET_WORDS})[A-Za-z0-9_-]{{0,20}}["'`]?\]?[ \t]{{0,4}}{_SIGN}[ \t]{{0,4}}[^ \t]"""
CANDIDATE = "|".join([
    # name=value in one piece
    rf"""(?<![A-Za-z0-9+/_=.-])[A-Za-z0-9_.-]{{0,40}}(?i:{_SECRET_WORDS})[A-Za-z0-9_-]{{0,20}}=[^\s"'`=]\S*""",
    # a quoted value up to its closing quote, with spaces and escaped quotes
    *[rf"(?<={q}){_ASSIGNED}(?=[^{q}\n])[^{q}\\\n]*+(?:\\.[^{q}\\\n]*+)*+(?={q})" for q in "\"'`"],
    rf"""{_ASSIGNED}[^\s"'`=:>]\S*""",
    # name and value together where a long name or much space parts them, which no look back spans
    rf"""(?!{_NEAR_VALUE})(?i:{_SECRET_WORDS})[A-Za-z0-9_-]*+["'`]?\]?[ \t]*+{_SIGN}[ \t]*+(?:{_QUOTED}|[^\s"'`=:>]\S*)""",
    # sixteen or more key-like characters with a digit
    r"(?<![A-Za-z0-9+/_=.-])(?=[A-Za-z+/_=.-]*+[0-9])[A-Za-z0-9+/_=.-]{16,}",
    rf"(?<![A-Za-z0-9])(?:{_KEY_BEGINNINGS})[A-Za-z0-9_-]{{16,}}",
])
# Characters read on either side of a candidate.
CONTEXT = 40
# Labelled findings used for training, at most.
TRAINING_ROWS = 20_000
DICTIONARY_WORDS = 150

_PLAIN_WORDS = "commit|revision|sha|md5|checksum|digest|hash|uuid|id|version|build|order|invoice|phone|isbn|url|http"
_PLAIN_PATHS = "test|spec|example|sample|fixture|doc|mock|vendor|lock"

FEATURES = ["size", "kind_changes", "letter_changes", "digits", "capitals", "marks", "distinct", "hexadecimal", "covered",
            "secret_before", "plain_before", "assigned", "quoted", "words_after", "plain_path"]


def frequent_words(docs: DataFrame, count: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of four to twelve letters over all texts."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\b[a-z]{4,12}\b"), F.lit(0))).alias("word"))
    return [row.word for row in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(count).collect()]


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """One row per candidate: doc_id, path, start, candidate, before and after (the text around it)."""
    text = F.col("text")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(path_col).cast("string") if path_col else F.lit(""), F.lit("")).alias("path"))
    rows = rows.withColumn("found", F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))).where("size(found) > 0")
    # what stands between the candidates gives their positions
    gaps = F.split(text, CANDIDATE, -1)
    pairs = F.arrays_zip(F.transform(gaps, F.length).alias("gap"), F.transform("found", F.length).alias("size"))
    ends = F.aggregate(pairs, F.array(F.lit(0)), lambda done, pair: F.concat(
        done, F.array(F.element_at(done, -1) + pair["gap"] + F.coalesce(pair["size"], F.lit(0)))))
    return (rows.withColumn("ends", ends).select("doc_id", "path", "text", "ends", F.posexplode("found").alias("nth", "candidate"))
            .withColumn("start", F.element_at("ends", F.col("nth") + 2) - F.length("candidate"))
            .select("doc_id", "path", "start", "candidate",
                    F.substring(text, F.greatest(F.lit(1), F.col("start") + 1 - CONTEXT), F.least(F.lit(CONTEXT), F.col("start"))).alias("before"),
                    F.substring(text, F.col("start") + 1 + F.length("candidate"), F.lit(CONTEXT)).alias("after")))


def with_features(candidates: DataFrame, dictionary: list[str]) -> DataFrame:
    """``candidates`` with the columns named in ``FEATURES``."""
    found, size = F.col("candidate"), F.greatest(F.lit(1), F.length("candidate"))

    def share(pattern: str) -> Column:
        return (size - F.length(F.regexp_replace(found, pattern, ""))) / size

    # a: lower-case letter, A: capital, 0: digit, _: any other
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(found, "[a-z]", "a"), "[A-Z]", "A"), "[0-9]", "0"), "[^aA0]", "_")
    letters = F.lower(F.regexp_replace(found, "[^A-Za-z]", ""))
    # consonants and vowels alternate in words and hardly in keys
    sounds = F.regexp_replace(F.regexp_replace(letters, "[^aeiouy]", "c"), "[aeiouy]", "v")
    listed = "|".join(sorted(dictionary, key=lambda word: (-len(word), word))) or "(?!)"
    before, after = F.lower("before"), F.lower("after")
    values = {
        "size": F.length(found), "kind_changes": F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")) / size,
        "letter_changes": F.length(F.regexp_replace(sounds, r"(.)\1+", "$1")) / F.greatest(F.lit(1), F.length(letters)),
        "digits": share("[0-9]"), "capitals": share("[A-Z]"), "marks": share("[^A-Za-z0-9]"),
        "distinct": F.size(F.array_distinct(F.split(found, ""))) / size, "hexadecimal": found.rlike("^([0-9a-f]+|[0-9A-F]+)$"),
        "covered": F.lit(1) - F.length(F.regexp_replace(letters, listed, "")) / F.greatest(F.lit(1), F.length(letters)),
        "secret_before": F.concat(before, F.lower(found)).rlike(rf"({_SECRET_WORDS})[^\n]{{0,24}}$") | found.rlike(rf"(?i)({_SECRET_WORDS})[A-Za-z0-9_-]*[\"'`]?\]?\s*[=:]"),
        "plain_before": before.rlike(rf"\b({_PLAIN_WORDS})\b[^\n]{{0,8}}$"), "assigned": before.rlike("[=:]\\s*[\"']?$") | found.contains("="),
        "quoted": before.rlike("[\"']$"), "words_after": after.rlike(r"^\W{0,3}[a-z]+ [a-z]+"), "plain_path": F.lower("path").rlike(_PLAIN_PATHS),
    }
    return candidates.select("*", *[F.coalesce(values[name].cast("double"), F.lit(0.0)).alias(name) for name in FEATURES])


def train_filter(labelled: DataFrame, dictionary: list[str], seed: int = 7, rows: int = TRAINING_ROWS) -> PipelineModel:
    """A forest from findings with the columns of ``find_candidates`` and ``is_secret`` (0 or 1); uses ``rows`` of them at most."""
    chosen = labelled.where("is_secret IN (0, 1)").orderBy(F.xxhash64("candidate", "before")).limit(rows)
    table = with_features(chosen.withColumn("label", F.col("is_secret").cast("double")), dictionary).select("label", *FEATURES)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=seed)
    return PipelineModel([assembler, forest.fit(assembler.transform(table))])


def scan_secrets(docs: DataFrame, model: PipelineModel, dictionary: list[str], id_col: str = "doc_id",
                 text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """Every candidate of ``docs`` with its score: doc_id, path, start, candidate, score, is_secret."""
    scored = model.transform(with_features(find_candidates(docs, id_col, text_col, path_col), dictionary))
    return scored.select("doc_id", "path", "start", "candidate", vector_to_array("probability")[1].alias("score"),
                         (F.col("prediction") == 1).alias("is_secret"))
