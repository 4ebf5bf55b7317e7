"""Leaked credential detection using only DataFrame operations.

A high-recall regex extracts every long token and assigned value as a candidate. Most candidates are
hashes, identifiers, placeholders or long words. A random forest trained on manually labelled
findings filters out these false positives using each candidate's length, character transitions,
dictionary coverage, path and context words.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    concat_ws,
    count_if,
    desc,
    explode,
    expr,
    lag,
    lead,
    least,
    left,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sha2,
    split,
    struct,
    xxhash64,
)

from firmscope.llm.forest import Forest, train_forest
from firmscope.llm.frames import bounded_sample, evaluate_once
from firmscope.storage.scratch import held_briefly

ASSIGNMENT_PATTERN = r"""[=:] {0,2}["']?"""
ASSIGNED_VALUE_PATTERN = r"""(?![/=])[^\s"'`:,;<>()\[\]{}\\]{6,}+"""
LONG_TOKEN_PATTERN = r"""(?<![\w+/-])[\w+/-]{16,}+(?:={1,2}(?=["']?(?:[\s,;]|$)))?"""
CANDIDATE_PATTERN = f"{ASSIGNMENT_PATTERN}{ASSIGNED_VALUE_PATTERN}|{LONG_TOKEN_PATTERN}"

# Access key prefixes of widely used services.
KEY_PREFIXES = "A[KS]IA|AIza|gh[pousr]_|github_pat_|glpat-|[sr]k_live_|sk-|xox[abprs]-|npm_|hf_|eyJ"

CONTEXT_CHARS = 48
CONTEXT_WORDS = 3
WORD_LENGTHS = range(8, 2, -1)
FINDING_COLUMNS = ("path", "candidate", "before", "after")

# A context word is a cue if it occurs in at least this many findings and their class-balanced
# positive rate is at least this far from 0.5.
MIN_CUE_FINDINGS, MIN_CUE_LEAN = 8, 0.3


@dataclass(frozen=True)
class Vocabulary:
    """Dictionary words, plus positive and negative cue words from paths and surrounding text."""

    dictionary: list[str]
    alarming: list[str]
    calming: list[str]


@dataclass(frozen=True)
class SecretModel:
    """A random forest and the vocabulary used to compute its features."""

    vocabulary: Vocabulary
    forest: Forest


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return one row per candidate secret in the full ``text`` of each document.

    ``path_col`` names the column holding the document's path. The output columns are ``doc_id``,
    ``path``, ``start`` (zero-based character offset), ``candidate`` and the context ``before`` and
    ``after`` it. Null or empty text yields no candidates, and null IDs and paths are preserved.
    Documents are deduplicated by ID, path and text. Other columns are ignored.
    """
    gaps = split("text", CANDIDATE_PATTERN)
    split_docs = docs.filter(col("text").rlike(CANDIDATE_PATTERN)).select(
        struct("doc_id", col(path_col).alias("path"), xxhash64("text")).alias(
            "document"
        ),
        regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0).alias("match"),
        gaps.alias("gap"),
    )
    # Only the head and tail of each gap are shuffled. The last gap has no match after it.
    segments = split_docs.select(
        "document", posexplode(arrays_zip("gap", "match"))
    ).select(
        "document",
        "pos",
        "col.match",
        F.length("col.gap").alias("gap_length"),
        left("col.gap", lit(CONTEXT_CHARS)).alias("head"),
        right("col.gap", lit(CONTEXT_CHARS)).alias("tail"),
    )
    window = Window.partitionBy("document").orderBy("pos")
    end = F.sum(col("gap_length") + F.length("match")).over(window)
    candidate = regexp_replace("match", f"^{ASSIGNMENT_PATTERN}", "")
    operator = regexp_extract("match", f"^{ASSIGNMENT_PATTERN}", 0)
    before = concat_ws("", lag("match").over(window), "tail", operator)
    after = concat_ws("", lead("head").over(window), lead("match").over(window))
    candidates = segments.distinct().select(
        "document.doc_id",
        "document.path",
        (end - F.length(candidate)).alias("start"),
        candidate.alias("candidate"),
        right(before, lit(CONTEXT_CHARS)).alias("before"),
        left(after, lit(CONTEXT_CHARS)).alias("after"),
    )
    return candidates.filter("candidate IS NOT NULL")


def fit_secret_model(
    findings: DataFrame,
    sample_size: int = 4000,
    max_words: int = 2000,
    n_trees: int = 24,
    depth: int = 8,
) -> SecretModel:
    """Train a model on ``find_candidates`` output labelled with a boolean ``is_secret`` column.

    Up to ``sample_size`` distinct findings are sampled per class. The dictionary and cue words, up
    to ``max_words`` each, are learned from their context. Findings with no label or candidate are
    dropped, and other nulls are treated as empty strings. With only one class, the model always
    predicts that class. With no findings, it classifies every candidate as a secret.
    """
    labelled = findings.select(*FINDING_COLUMNS, col("is_secret").alias("label"))
    valid_findings = labelled.filter("label IS NOT NULL AND candidate != ''")
    with held_briefly(bounded_sample(valid_findings, sample_size, ["label"])) as sample:
        counts = dict(sample.groupBy("label").count().collect())
        if len(counts) < 2:
            return SecretModel(
                Vocabulary([], [], []), Forest.constant(float(False not in counts))
            )
        vocabulary = _learn_vocabulary(sample, counts, max_words)
        # Use one sorted partition so training is independent of input partitioning and row order.
        examples = _with_features(sample, vocabulary).repartition(1)
        examples = examples.sortWithinPartitions("label", "draw").select(
            "features", "label"
        )
        with held_briefly(examples) as training_data:
            return SecretModel(vocabulary, train_forest(training_data, n_trees, depth))


def classify_candidates(
    candidates: DataFrame, model: SecretModel, threshold: float = 0.5
) -> DataFrame:
    """Add or replace ``probability`` and ``is_secret`` (``probability >= threshold``)."""
    rows = candidates.select(struct("*").alias("row"), *FINDING_COLUMNS)
    probability = evaluate_once(model.forest.probability("features")).alias(
        "probability"
    )
    scored = _with_features(rows, model.vocabulary).select("row", probability)
    output_row = col("row").withField("probability", col("probability"))
    output_row = output_row.withField("is_secret", col("probability") >= threshold)
    return scored.select(output_row.alias("row")).select("row.*")


def scan_secrets(
    docs: DataFrame, model: SecretModel, path_col: str = "source"
) -> DataFrame:
    """Return the candidates classified as secrets, masked so they are safe to share.

    The columns are ``doc_id``, ``path``, ``start``, ``length``, ``masked``, ``sha256`` (of the
    unmasked value) and ``probability``. Nulls, empty text and duplicates are handled as in
    ``find_candidates``.
    """
    length = F.length("candidate")
    visible_prefix = left("candidate", least(lit(4), (length / 5).cast("int")))
    return (
        classify_candidates(find_candidates(docs, path_col), model)
        .filter("is_secret")
        .select(
            "doc_id",
            "path",
            "start",
            length.alias("length"),
            concat(visible_prefix, lit("****")).alias("masked"),
            sha2("candidate", 256).alias("sha256"),
            "probability",
        )
    )


def _learn_vocabulary(
    sample: DataFrame, class_counts: dict[bool, int], limit: int
) -> Vocabulary:
    def collect_top(counts: DataFrame) -> list:
        return counts.orderBy(desc("count"), "word").limit(limit).collect()

    tokens_sql = _tokenize_sql(
        "concat_ws(' ', before, after, IF(label, NULL, candidate))"
    )
    words = sample.selectExpr(f"explode({tokens_sql}) AS word")
    words = words.filter(F.length("word").isin(*WORD_LENGTHS)).groupBy("word").count()

    context = explode(
        expr(f"array_distinct(concat({', '.join(_context_words_sql())}))")
    ).alias("word")
    positive_freq = count_if("label") / class_counts[True]
    negative_freq = count_if(~col("label")) / class_counts[False]
    polarity = (positive_freq / (positive_freq + negative_freq) - 0.5).alias("lean")
    stats = (
        sample.select("label", context)
        .groupBy("word")
        .agg(F.count("*").alias("count"), polarity)
    )
    cues = collect_top(
        stats.filter(f"count >= {MIN_CUE_FINDINGS} AND abs(lean) >= {MIN_CUE_LEAN}")
    )
    return Vocabulary(
        dictionary=[row.word for row in collect_top(words.filter("count > 1"))],
        alarming=[cue.word for cue in cues if cue.lean > 0],
        calming=[cue.word for cue in cues if cue.lean < 0],
    )


def _with_features(findings: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def in_dictionary_sql(length: int) -> str:
        words = (word for word in vocabulary.dictionary if len(word) == length)
        return _is_in_sql(f"left(next, {length})", words)

    word_length_cases = " ".join(
        f"WHEN {in_dictionary_sql(n)} THEN {n}" for n in WORD_LENGTHS
    )
    coverage_sql = f"""reduce(
        transform(ahead, (next, at) -> named_struct(
            'start', at, 'stop', at + CASE {word_length_cases} ELSE 0 END)),
        named_struct('letters', 0, 'reach', 0),
        (done, word) -> named_struct(
            'letters', done.letters + greatest(0, word.stop - greatest(word.start, done.reach)),
            'reach', greatest(word.stop, done.reach))
    ).letters"""
    bigrams = {
        word[i : i + 2] for word in vocabulary.dictionary for i in range(len(word) - 1)
    }
    count_exprs = [
        *(
            f"regexp_count(candidate, '{chars}')"
            for chars in ("[a-z]", "[A-Z]", "[0-9]", "[_./-]")
        ),
        "regexp_count(candidate, '[0-9a-fA-F]')",
        "regexp_count(candidate, '[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+')",
        "regexp_count(candidate, '[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])')",
        "regexp_count(candidate, '[a-z](?=[A-Z])')",
        r"regexp_count(candidate, r'(.)(?=\1)')",
        f"size(filter(ahead, next -> {_is_in_sql('left(next, 2)', bigrams)}))",
        coverage_sql,
    ]
    features = [
        "length(candidate)",
        *(f"{count} / greatest(1, length(candidate))" for count in count_exprs),
        f"candidate RLIKE '^(?:{KEY_PREFIXES})'",
        r"before RLIKE r'[=:]\W{0,3}$'",
        *(
            f"size(filter({words}, word -> {_is_in_sql('word', cues)}))"
            for words in _context_words_sql()
            for cues in (vocabulary.alarming, vocabulary.calming)
        ),
    ]
    # Extract the next few characters at each offset. Substring calls would rescan from the start.
    lookahead = regexp_extract_all(
        lower("candidate"), lit(f"(?=(.{{1,{max(WORD_LENGTHS)}}}))")
    )
    vector_sql = ", ".join(f"coalesce(double({feature}), 0D)" for feature in features)
    with_lookahead = findings.withColumn("ahead", evaluate_once(lookahead))
    return with_lookahead.withColumn(
        "features", evaluate_once(expr(f"array({vector_sql})"))
    )


def _context_words_sql() -> list[str]:
    """Build SQL for the words in the path and the nearest words before and after the candidate."""
    return [
        _tokenize_sql("path"),
        f"slice(reverse({_tokenize_sql('before')}), 1, {CONTEXT_WORDS})",
        f"slice({_tokenize_sql('after')}, 1, {CONTEXT_WORDS})",
    ]


def _tokenize_sql(text_sql: str) -> str:
    """Build SQL that tokenizes text into lowercase words, splitting camelCase."""
    spaced_sql = f"regexp_replace(coalesce({text_sql}, ''), '([a-z])([A-Z])', '$1 $2')"
    return f"regexp_extract_all(lower({spaced_sql}), '[a-z]{{2,}}', 0)"


def _is_in_sql(value_sql: str, words: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate. ``words`` must contain only the letters a to z."""
    return f"{value_sql} IN ({', '.join(map(repr, ['', *sorted(words)]))})"
