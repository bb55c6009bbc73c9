"""Find benchmark items in a corpus, even when their numbers, names or units have been changed.

Documents and items are normalized to templates, with typed placeholders for numbers, names and units. Sliding windows
over the templates are hashed and joined. A match only counts if the document fills the item's slots consistently: where
the item repeats a name or number, the document must too. Windows that are mostly placeholders are joined on their
literal tokens instead.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    inline,
    least,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    replace,
    sequence,
    struct,
    substring_index,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tickloom.llm.corpus import (
    DOC_KEY,
    broadcast_if_small,
    is_broadcastable,
    join_on_key,
    key_columns,
    select_keyed_rows,
    select_keyed_texts,
    materialize,
    text_or_empty,
)
from tickloom.llm.expressions import let, index_array
from tickloom.llm.sieve import bloom_filter_rows

NUMBER, NAME, UNIT = PLACEHOLDERS = ("<number>", "<name>", "<unit>")

_TOKEN_PATTERN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+){0,8}"

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time and money: first those with a regular plural, then symbols and other forms.
_REGULAR_UNITS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year cent dollar euro rupee degree
""".split()
_OTHER_UNITS = "mm cm km ft inch inches foot feet mg kg oz lb lbs ml sec min hr hrs mph kph usd eur yen percent".split()
UNITS = [*_REGULAR_UNITS, *(f"{unit}s" for unit in _REGULAR_UNITS), *_OTHER_UNITS]


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Each window spans `window` tokens, or the whole item if it is shorter. A window with fewer than `min_words`
    non-placeholder tokens is too generic as a template, so it has no slots and is matched literally, ignoring case. A
    verbatim copy therefore always covers the whole item, however short.

    Windows that match at the same offset form an alignment. Its consistency is the number of distinct slot values in
    the item divided by the number of distinct (item value, document value) pairs.
    Together, the consistent alignments must cover at least `min_tokens` item tokens or a `min_coverage` fraction.
    """

    window: int = 8
    min_words: int = 4
    min_consistency: float = 0.85
    min_tokens: int = 13
    min_coverage: float = 0.7


DEFAULT_MATCH_RULE = MatchRule()


def tokenize(text: Column) -> Column:
    """Extract word and number tokens. The German sharp s is expanded to "ss" so that uppercased copies match."""
    return regexp_extract_all(
        replace(text, lit("ß"), lit("ss")), lit(_TOKEN_PATTERN), 0
    )


def normalize_token(token: Column) -> Column:
    """Return the token's placeholder, or the lowercased token if it has none. Any mixed-case word counts as a name."""
    return let(
        lower(token),
        lambda word: when((word < "a") | word.isin(NUMBER_WORDS), NUMBER)
        .when(word.isin(UNITS), UNIT)
        .when((token != word) & (token != upper(token)), NAME)
        .otherwise(word),
    )


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = DEFAULT_MATCH_RULE
) -> DataFrame:
    """Return one row per matching pair of document and `benchmark` item (item_id, text).

    The output columns are doc_id, text_hash, item_id, matched_tokens, coverage and changed_slots (the number of values
    replaced in the document). Duplicate rows on either side count once, and null or empty texts never match.

    The corpus is scanned once, and a broadcast join avoids shuffling its windows. If the benchmark has too many windows
    to broadcast, a fixed-size Bloom filter is broadcast instead to prefilter the corpus windows before the join.
    """
    item_windows = materialize(
        _build_item_windows(benchmark, rule), "benchmark-windows"
    )
    shapes = sorted(item_windows.select("width", "literal").distinct().collect()) or [
        (rule.window, False)
    ]
    tokenized_docs = select_keyed_texts(docs).select(
        *DOC_KEY, tokenize(col("text")).alias("tokens")
    )
    doc_windows = _explode_windows(tokenized_docs, shapes).drop("width", "literal")
    if is_broadcastable(item_windows):
        window_matches = doc_windows.join(broadcast(item_windows), "window")
    else:
        window_matches = bloom_filter_rows(doc_windows, item_windows, "window").join(
            item_windows, "window"
        )

    def collect_array_union(values: Column) -> Column:
        return array_distinct(flatten(collect_set(values)))

    bindings = zip_with(
        "slots", "fillers", lambda slot, filler: concat(slot, lit("="), lower(filler))
    )
    pair_key = [*DOC_KEY, "item_id", "item_hash", "item_tokens"]
    alignments = window_matches.groupBy(
        *pair_key, (col("at") - col("item_at")).alias("shift")
    ).agg(
        collect_array_union(
            sequence("item_at", col("item_at") + col("width") - 1)
        ).alias("covered"),
        collect_array_union(array_compact(bindings)).alias("bindings"),
    )
    slot_values = array_distinct(
        transform("bindings", lambda binding: substring_index(binding, "=", 1))
    )
    changed_bindings = F.filter(
        "bindings", lambda b: substring_index(b, "=", 1) != substring_index(b, "=", -1)
    )
    matches = (
        alignments.filter(
            F.size(slot_values) >= rule.min_consistency * F.size("bindings")
        )
        .groupBy(*pair_key)
        .agg(
            F.size(collect_array_union(col("covered")))
            .cast("long")
            .alias("matched_tokens"),
            F.size(collect_array_union(changed_bindings))
            .cast("long")
            .alias("changed_slots"),
        )
        .withColumn("coverage", col("matched_tokens") / col("item_tokens"))
    )
    meets_threshold = (col("matched_tokens") >= rule.min_tokens) | (
        col("coverage") >= rule.min_coverage
    )
    return matches.filter(meets_threshold).select(
        *DOC_KEY, "item_id", "matched_tokens", "coverage", "changed_slots"
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = DEFAULT_MATCH_RULE
) -> DataFrame:
    """Return (doc_id, contaminated, n_items) for each row, with the `find_benchmark_items` metrics of its best match.

    The best match has the highest coverage, with ties broken by most matched tokens, fewest changed slots and then
    smallest item id. Clean, null or empty texts get a null item id and zero metrics. Rows with null ids and duplicate
    rows are preserved.
    """
    metric_columns = ("coverage", "matched_tokens", "changed_slots")
    sort_key = struct(
        -col("coverage"), -col("matched_tokens"), "changed_slots", "item_id"
    )
    best_matches = (
        find_benchmark_items(docs, benchmark, rule)
        .groupBy(*DOC_KEY)
        .agg(
            count("*").alias("n_items"),
            min_by(struct("item_id", *metric_columns), sort_key).alias("best"),
        )
    )
    return join_on_key(
        docs.select(*key_columns()), materialize(best_matches, "contamination"), "left"
    ).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        *(coalesce(f"best.{name}", lit(0)).alias(name) for name in metric_columns),
        "best.item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = DEFAULT_MATCH_RULE
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, preserving all columns. Null and empty texts are kept."""
    contaminated_keys = materialize(
        find_benchmark_items(docs, benchmark, rule).select(*DOC_KEY), "contamination"
    )
    return join_on_key(
        select_keyed_rows(docs), broadcast_if_small(contaminated_keys), "left_anti"
    ).select("row.*")


def _explode_windows(
    df: DataFrame, shapes: list[tuple[Column | int, bool]]
) -> DataFrame:
    """Explode `tokens` into one row per sliding window for each (`width`, `literal`) pair in `shapes`.

    Each row has the window's position (`at`), hash (`window`) and original tokens (`fillers`). Literal windows hash
    the lowercased tokens; other windows hash the template.
    """
    start = col("at") + 1
    width = col("width")
    is_literal = col("literal")
    shape_structs = (
        struct(lit(size).alias("width"), lit(literal).alias("literal"))
        for size, literal in shapes
    )
    hashes = when(is_literal, F.slice("spelling", start, width)).otherwise(
        F.slice("template", start, width)
    )
    return (
        df.withColumn(
            "template",
            transform("tokens", lambda token: xxhash64(normalize_token(token))),
        )
        .withColumn(
            "spelling", transform("tokens", lambda token: xxhash64(lower(token)))
        )
        .select("*", inline(array(*shape_structs)))
        .withColumn("at", explode(index_array(F.size("tokens") - width + 1)))
        .withColumn("window", xxhash64(is_literal, hashes))
        .withColumn("fillers", F.slice("tokens", start, width))
        .drop("tokens", "template", "spelling")
    )


def _build_item_windows(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    """Build the windows of every item, with `slots` holding each placeholder's value and null for literal tokens.

    Each item also gets a lowercased variant, which has no name placeholders, to match all-lowercase and all-uppercase
    copies.
    """
    text = text_or_empty()
    variants = benchmark.select(
        "item_id",
        xxhash64(text).alias("item_hash"),
        explode(array(tokenize(text), tokenize(lower(text)))).alias("tokens"),
    ).withColumn("item_tokens", F.size("tokens"))
    window_width = least("item_tokens", lit(rule.window))
    slots = transform(
        "fillers",
        lambda token: when(normalize_token(token).isin(*PLACEHOLDERS), lower(token)),
    )
    windows = _explode_windows(
        variants, [(window_width, False), (window_width, True)]
    ).withColumn("slots", slots)
    word_count = col("width") - F.size(array_compact("slots"))
    return (
        windows.filter(
            (col("width") > 0)
            & (col("literal") == (word_count < max(rule.min_words, 1)))
        )
        .withColumn(
            "slots", transform("slots", lambda slot: when(~col("literal"), slot))
        )
        .withColumnRenamed("at", "item_at")
        .drop("fillers")
        .distinct()
    )
