"""Entity resolution for list entries that have a name but no valid ID."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    length,
    lit,
    nullif,
    reduce,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from firmscope.functions.columns import ColumnOrName, is_true
from firmscope.functions.conditions import is_active
from firmscope.functions.identifiers import company_root
from firmscope.functions.text import fold
from firmscope.operators.cleaning import (
    distinct_names,
    distinct_company_roots,
    explode_non_blank,
    filter_valid_ids,
    filter_invalid_ids,
)
from firmscope.operators.joins import flag_members, lookup, union_all
from firmscope.operators.sieves import bloom_prefilter
from firmscope.operators.similarity import find_similar_names, find_nearest_names
from firmscope.storage.scratch import Materializer, materialize, workspace

# Legal-form abbreviations and connectives, which sources include and spell inconsistently.
STOP_WORDS = (
    *(
        "cia",
        "eireli",
        "epp",
        "limitada",
        "ltda",
        "me",
        "mei",
        "s a",
        "sa",
        "sociedade anonima",
    ),
    *("da", "das", "de", "do", "dos", "e"),
)

# Name-matching methods in priority order, most reliable first.
MATCH_METHODS = (
    *("same_name", "same_words", "one_edit", "dropped_words", "two_edits"),
    *("respelled_words", "contained_words"),
)

# For unmatched names shorter than this, one edit is as likely to be a different name as a typo.
MIN_FUZZY_MATCH_LENGTH = 12


def fuzzy_name_matches(
    entries: DataFrame, registry: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return the nearest registry name for each entry name with no valid ID or exact match."""
    with workspace() as store:
        registry_names = store(distinct_names(registry, "razao_social"))
        unmatched_names = store(
            distinct_names(filter_invalid_ids(entries), "nome").join(
                registry_names, "name", "left_anti"
            )
        )
        return find_nearest_names(
            unmatched_names, registry_names, max_edits
        ).withColumnRenamed("name", "nome")


def remove_stop_words(normalized_name: ColumnOrName) -> Column:
    """Remove punctuation and stop words from a normalized name and collapse whitespace."""
    cleaned = regexp_replace(normalized_name, r"[^\p{L}\p{N}]+", " ")
    stop_word_pattern = f" (?:{'|'.join(STOP_WORDS)})(?= |$)"
    return trim(regexp_replace(trim(cleaned), stop_word_pattern, ""))


def resolve_entities(entries: DataFrame, registry: DataFrame) -> DataFrame:
    """Resolve entries without a valid ID to entities, one row per list and non-blank name.

    Names are matched against company names from the registry and from entries with a valid ID.
    ``method`` is the first of ``MATCH_METHODS`` to match any company, and ``n_candidates`` is the
    number it matches. Among companies with the same name, those listed by ID on any list are
    preferred, then active ones. If a tie remains, ``root`` is null. The same rules apply to
    companies whose names differ but match equally closely.

    ``entity_id`` is the root, falling back to the name without stop words. Unmatched entries are
    compared with each other, so that entries for the same unknown company are linked across lists.
    """
    mentions = (
        filter_invalid_ids(entries).groupBy("lista", "nome").agg(count("*").alias("n"))
    )
    with workspace() as store:
        mentions = store(mentions.withColumn("name", fold("nome"))).filter("name != ''")
        companies = store(_company_names(registry, entries))
        names = store(_with_words(mentions))
        lookup_keys = store(
            _build_lookup_keys(names, store(_with_words(companies)), store)
        )
        company_index = _build_company_index(
            companies, lookup_keys.select("key"), distinct_company_roots(entries)
        )
        best_matches = _select_best_matches(
            lookup(lookup_keys, "key", company_index, on="key", how="inner")
        )
        names = store(names.join(best_matches, "name", "left"))
        registry_roots = bloom_prefilter(
            filter_valid_ids(registry).select(company_root().alias("root")),
            "root",
            names,
        )
        unmatched = (
            names.filter("trust IS NULL AND words != ''").select("words").distinct()
        )
        names = lookup(
            names, "words", _canonicalize_spellings(unmatched, store), on="words"
        )
        canonical_name = coalesce("common_words", nullif("words", lit("")), "name")
        linked = lookup(mentions, "name", names, on="name")
        resolved = flag_members(linked, "root", {"in_registry": registry_roots}).select(
            "lista",
            "nome",
            col("n").alias("n_entries"),
            coalesce("root", concat(lit("name:"), canonical_name)).alias("entity_id"),
            "root",
            "in_registry",
            get(lit(list(MATCH_METHODS)), "trust").alias("method"),
            coalesce("n_candidates", lit(0)).alias("n_candidates"),
        )
        return materialize(resolved)


def _with_words(df: DataFrame) -> DataFrame:
    return df.select("name").distinct().withColumn("words", remove_stop_words("name"))


def _company_names(registry: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each company's normalized names, with an ``active`` flag per name."""
    aliases = entries.select("cnpj", col("nome").alias("razao_social"))
    return (
        filter_valid_ids(registry.unionByName(aliases, allowMissingColumns=True))
        .select(
            company_root().alias("root"),
            explode_non_blank(fold("razao_social")),
            "situacao",
        )
        .groupBy("root", "name")
        .agg(bool_or(is_true(is_active())).alias("active"))
    )


def _build_company_index(
    companies: DataFrame, lookup_keys: DataFrame, listed_roots: DataFrame
) -> DataFrame:
    """Return one row per matched lookup ``key``, with its candidates summarized in ``rivals``.

    Companies that share a key are pre-aggregated here to avoid fan-out in the join with entries.
    """
    words = col("words")

    def drop_word(_: Column, index: Column) -> Column:
        return concat(F.slice(words, 1, index), F.slice(words, index + 2, size(words)))

    partial_names = concat(
        transform(words, drop_word),
        transform(words, lambda _, index: F.slice(words, 1, index)),
    )
    keys = concat(
        array(_key("name", "name"), _key("words", array_join(words, " "))),
        transform(partial_names, lambda tokens: _key("part", array_join(tokens, " "))),
    )
    company_keys = companies.withColumn(
        "words", split(remove_stop_words("name"), " ")
    ).select("root", "active", explode(keys).alias("key"))
    matches = (
        lookup(
            bloom_prefilter(company_keys, "key", lookup_keys),
            "key",
            lookup_keys.distinct(),
            on="key",
            how="left_semi",
        )
        .groupBy("key", "root")
        .agg(bool_or("active").alias("active"))
    )
    priority = col("listed").cast("int") * 2 + col("active").cast("int")
    candidates = flag_members(matches, "root", {"listed": listed_roots}).withColumn(
        "standing", priority
    )
    summary = struct(
        count("*").alias("n"),
        F.min(struct(-col("standing"), "root")).alias("smallest"),
        F.max(struct("standing", "root")).alias("greatest"),
    )
    return candidates.groupBy("key").agg(summary.alias("rivals"))


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Aggregate each name's candidates across all keys of its highest-priority matching method.

    Keys with identical candidate sets count once. Partially overlapping sets are overcounted.
    """
    best_matches = (
        _keep_min_per_name(matches, "trust")
        .select("name", "trust", "rivals")
        .distinct()
    )
    # The match is unambiguous if the min and max root among top-priority candidates are equal.
    min_root = F.min("rivals.smallest")["root"]
    max_root = F.max("rivals.greatest")["root"]
    return best_matches.groupBy("name", "trust").agg(
        when(min_root == max_root, min_root).alias("root"),
        F.sum("rivals.n").alias("n_candidates"),
    )


def _build_lookup_keys(
    names: DataFrame, known: DataFrame, store: Materializer
) -> DataFrame:
    """Build each name's company index keys, with the match method's rank as ``trust``."""

    def build_method_keys(
        df: DataFrame, method: str, key_type: str, text_column: str
    ) -> DataFrame:
        method_rank = lit(MATCH_METHODS.index(method)).alias("trust")
        return df.select("name", method_rank, _key(key_type, text_column).alias("key"))

    def exclude_exact_matches(df: DataFrame, column: str) -> DataFrame:
        known_values = bloom_prefilter(
            known.select(column).filter(col(column) != ""), column, names
        )
        return lookup(df, column, known_values.distinct(), on=column, how="left_anti")

    def find_closest_matches(
        query_names: DataFrame, known_names: DataFrame
    ) -> DataFrame:
        similar_pairs = store(
            find_similar_names(query_names.toDF("name"), known_names.toDF("name"))
        )
        return _keep_min_per_name(similar_pairs, "distance")

    # Each search only processes names left unmatched by the earlier, more reliable searches.
    no_exact_match = store(
        exclude_exact_matches(exclude_exact_matches(names, "name"), "words")
    )
    name_matches = find_closest_matches(
        no_exact_match.select("name"), known.select("name")
    )
    unmatched = no_exact_match.join(name_matches, "name", "left_anti")
    unmatched_words, known_words = (
        store(df.select("words").filter("words != ''").distinct())
        for df in (unmatched, known)
    )
    word_matches = lookup(
        unmatched,
        "words",
        find_closest_matches(unmatched_words, known_words),
        on="name",
        how="inner",
    )
    containing_names = _find_containing_names(unmatched_words, known_words)
    containment_matches = lookup(
        unmatched, "words", containing_names, on="words", how="inner"
    )
    return union_all(
        [
            build_method_keys(names, "same_name", "name", "name"),
            build_method_keys(names, "same_words", "words", "words"),
            build_method_keys(
                name_matches.filter("distance = 1"), "one_edit", "name", "candidate"
            ),
            build_method_keys(names, "dropped_words", "part", "words"),
            build_method_keys(
                name_matches.filter("distance = 2"), "two_edits", "name", "candidate"
            ),
            build_method_keys(word_matches, "respelled_words", "words", "candidate"),
            build_method_keys(
                containment_matches, "contained_words", "words", "candidate"
            ),
        ]
    )


def _find_containing_names(query_names: DataFrame, known: DataFrame) -> DataFrame:
    """Find each longer ``candidate`` with the same first word and ``words`` as a subsequence.

    Comparisons are limited by a blocking key: the name's first word and its rarest other word.
    """
    tokens = split("words", " ")
    first_token = substring_index("words", " ", 1)
    other_tokens = array_distinct(F.slice(tokens, 2, size(tokens)))
    blocking_keys = explode(
        transform(other_tokens, lambda token: xxhash64(first_token, token))
    )
    query_blocks = query_names.select("words", blocking_keys.alias("block"))
    candidate_blocks = known.select(
        col("words").alias("candidate"), blocking_keys.alias("block")
    )
    candidate_blocks = bloom_prefilter(candidate_blocks, "block", query_blocks)
    block_sizes = lookup(
        query_blocks, "block", candidate_blocks.groupBy("block").count(), on="block"
    )
    smallest_blocks = block_sizes.groupBy("words").agg(
        F.min(struct("count", "block"))["block"].alias("block")
    )
    matched_count = reduce(
        split("candidate", " "),
        lit(0),
        lambda acc, token: acc + token.eqNullSafe(get("parts", acc)).cast("int"),
    )
    pairs = lookup(
        smallest_blocks.withColumn("parts", tokens),
        "block",
        candidate_blocks,
        on="block",
        how="inner",
    )
    is_contained = (matched_count == size("parts")) & (col("words") != col("candidate"))
    return pairs.filter(is_contained).select("words", "candidate")


def _canonicalize_spellings(unmatched: DataFrame, store: Materializer) -> DataFrame:
    """Map each ``words`` value that matches no company to its canonical form, ``common_words``.

    A name first maps to the lexicographically smallest spelling within one edit. If exactly one
    maximal name (one contained in no other) contains that spelling, it maps to that name instead.
    This prevents a short name from merging two longer ones.
    """
    eligible_names = unmatched.filter(length("words") >= MIN_FUZZY_MATCH_LENGTH).toDF(
        "name"
    )
    similar_pairs = store(
        find_similar_names(eligible_names, eligible_names, max_edits=1)
    )
    min_spellings = similar_pairs.groupBy(col("name").alias("words")).agg(
        F.min("candidate").alias("spelling")
    )
    spelling_map = unmatched.join(min_spellings, "words", "left")
    spelling_map = store(
        spelling_map.withColumn("spelling", coalesce("spelling", "words"))
    )
    spellings = spelling_map.select(col("spelling").alias("words")).distinct()
    containing_names = store(_find_containing_names(spellings, spellings))
    maximal_names = lookup(
        containing_names,
        "candidate",
        containing_names.select("words").distinct(),
        "words",
        "left_anti",
    )
    unique_candidate = when(count("*") == 1, F.min("candidate")).alias("fullest")
    canonical_map = lookup(
        spelling_map,
        "spelling",
        maximal_names.groupBy("words").agg(unique_candidate),
        on="words",
    )
    return canonical_map.select(
        "words", coalesce("fullest", "spelling").alias("common_words")
    )


def _keep_min_per_name(df: DataFrame, order_column: str) -> DataFrame:
    """Keep the rows with the minimum ``order_column`` for each ``name``, including ties."""
    rank = F.rank().over(Window.partitionBy("name").orderBy(order_column))
    return df.withColumn("rank", rank).filter("rank = 1").drop("rank")


def _key(key_type: str, text: ColumnOrName) -> Column:
    return when(length(text) > 0, xxhash64(lit(key_type), text))
