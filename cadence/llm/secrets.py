"""Secret scans with a trigram index.

Each rule's pattern yields the character triples that every match must hold.
An index of those triples over all texts gives the candidates of a rule, and
only these are searched with its pattern. Rules whose matches need no fixed
triple search every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as codes
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import bitmap
from cadence.llm.common import cut_lineage, read_table
from cadence.llm.expressions import let

# Matches of one text are located in blocks of this many, as appending to a long array copies it.
MATCHES_PER_BLOCK = 200

# Alternatives of one literal part of a pattern; a part with more gives no triples.
MOST_STRINGS = 64


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: a pattern, and how many characters its group `measured` has at least."""

    kind: str
    pattern: str
    measured: int = 0
    least: int = 1


SECRET_RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        measured=2,
        least=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=20),
    SecretRule("hex", r"[0-9a-f]+", least=24),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    SecretRule("forge_token", r"gh[oprsu]_[A-Za-z0-9]+", least=40),
    SecretRule("chat_token", r"xox[abeoprs]-[A-Za-z0-9-]+", least=24),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
BASE_KINDS = ("assign", "access", "hex")


def _literals(node: list) -> list[set[str]]:
    """What a pattern's matches hold in order: sets of strings, of which one stands there. {""}: anything."""
    parts: list[set[str]] = [{""}]

    def append(strings: set[str] | None) -> None:
        if strings is None:
            parts.extend(({""}, {""}))  # the text in between is unknown
        elif len(joined := {a + b for a in parts[-1] for b in strings}) <= MOST_STRINGS:
            parts[-1] = joined
        else:
            parts.append(strings)

    for op, value in node:
        if op is codes.LITERAL:
            append({chr(value).lower()})
        elif op is codes.IN and all(x is codes.LITERAL for x, _ in value):
            append({chr(c).lower() for _, c in value})
        elif op is codes.SUBPATTERN:
            inner = _literals(value[3])
            append(inner[0] if len(inner) == 1 else None)
        elif op is codes.BRANCH:
            inner = [_literals(x) for x in value[1]]
            append(set().union(*[x[0] for x in inner]) if all(len(x) == 1 for x in inner) else None)
        elif op is codes.MAX_REPEAT and value[:2] == (0, 1):
            inner = _literals(value[2])
            append(inner[0] | {""} if len(inner) == 1 else None)
        else:
            append(None)
    return parts


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """Triples that every match holds: of each inner list, one set must be there in full.

    An empty query means that nothing can be required.
    """
    query = []
    for strings in _literals(list(parser.parse(pattern))):
        triples = [{s[i : i + 3] for i in range(len(s) - 2)} for s in sorted(strings)]
        if all(triples):  # a set that holds another one adds nothing
            query.append([t for t in triples if not any(other < t for other in triples)])
    return query


def trigram_index(documents: DataFrame, text_column: str, triples: list[str]) -> DataFrame:
    """Postings (triple, text_hash) of the given triples over all texts, letter case ignored."""
    lowered = F.lower(text_column)
    present = let(lowered, lambda text: F.filter(F.array(*map(F.lit, triples)), lambda t: F.contains(text, t)))
    return documents.select(F.explode(present).alias("triple"), F.xxhash64(text_column).alias("text_hash")).distinct()


def candidates(documents: DataFrame, text_column: str, rules: tuple[SecretRule, ...]) -> DataFrame:
    """For each text (by its hash) that can hold a secret, the kinds to search: (text_hash, kinds).

    Only rules with required triples take part. Postings are intersected within
    each alternative of a rule, and the rule's parts must all be met.
    """
    terms = [
        (rule.kind, part, choice, triple, len(triples), len(query))
        for rule in rules
        for query in [trigram_query(rule.pattern)]
        for part, choices in enumerate(query)
        for choice, triples in enumerate(choices)
        for triple in sorted(triples)
    ]
    spark = documents.sparkSession
    query = spark.createDataFrame(
        terms, "kind string, part int, choice int, triple string, n_triples int, n_parts int"
    )
    index = trigram_index(documents, text_column, sorted({t[3] for t in terms}))
    return (
        index.join(F.broadcast(query), "triple")
        .groupBy("text_hash", "kind", "part", "choice", "n_triples", "n_parts")
        .count()
        .where("count = n_triples")
        .groupBy("text_hash", "kind", "n_parts")
        .agg(F.count_distinct("part").alias("met"))
        .where("met = n_parts")
        .groupBy("text_hash")
        .agg(F.sort_array(F.collect_set("kind")).alias("kinds"))
    )


def _located(parts: Column, start: Column, rule: SecretRule, order: int) -> Column:
    """Spans of a rule's matches, given in order with the text before each; `start` is where the first part begins."""
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")

    def add(seen: Column, part: Column) -> Column:
        start = seen["at"] + part["gap"]
        end = start + part["size"]
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        found = F.when(part["measured"] >= rule.least, F.concat(seen["spans"], F.array(span)))
        return F.struct(F.coalesce(end, start).alias("at"), F.coalesce(found, seen["spans"]).alias("spans"))

    return F.aggregate(parts, F.struct(start.alias("at"), none.alias("spans")), add, lambda seen: seen["spans"])


def _spans(text: Column, rule: SecretRule, order: int) -> Column:
    """All matches of one rule in a text: their order, kind, start and end, in characters.

    The text between matches and the matches themselves add up to positions.
    They are summed by block first, then within each block.
    """
    hits = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    parts = F.zip_with(
        F.split(text, rule.pattern, -1),
        F.arrays_zip(hits.alias("hit"), F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.measured)).alias("value")),
        lambda gap, x: F.struct(
            F.length(gap).alias("gap"), F.length(x["hit"]).alias("size"), F.length(x["value"]).alias("measured")
        ),
    )

    def in_blocks(parts: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(parts), F.lit(MATCHES_PER_BLOCK))
        return F.transform(firsts, lambda first: F.slice(parts, first, MATCHES_PER_BLOCK))

    def block_starts(blocks: Column) -> Column:
        def total(block: Column) -> Column:
            return F.aggregate(block, F.lit(0), lambda sum_, x: sum_ + x["gap"] + F.coalesce(x["size"], F.lit(0)))

        return F.aggregate(
            blocks, F.array(F.lit(0)), lambda starts, block: F.concat(starts, F.array(F.element_at(starts, -1) + total(block)))
        )

    def locate(blocks: Column) -> Column:
        numbered = F.arrays_zip(blocks.alias("parts"), F.slice(block_starts(blocks), 1, F.size(blocks)).alias("start"))
        return F.flatten(F.transform(numbered, lambda block: _located(block["parts"], block["start"], rule, order)))

    located = let(let(parts, in_blocks), locate)
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    return F.when(F.regexp_like(text, F.lit(_quick_test(rule))), located).otherwise(none)


def _quick_test(rule: SecretRule) -> str:
    """A pattern that every text with a match of sufficient length holds, cheap to test."""
    if rule.measured == 0 and rule.pattern.endswith("+") and rule.pattern.count("+") == 1:
        fixed = len(rule.pattern.rpartition("[")[0]) if "[" in rule.pattern else 0
        return rule.pattern[:-1] + f"{{{max(1, rule.least - fixed)},}}"
    return rule.pattern


def candidate_bitmaps(found: DataFrame, kinds: list[str], bits: int) -> DataFrame:
    """Bitmaps of the candidates' hashes, one column for each kind: (_row, _may_0, _may_1, ...), 64 MB a kind at most."""
    place = bitmap.address(F.col("text_hash"), bits)
    bit = bitmap.bit_in_row(place)
    columns = [
        F.bitmap_construct_agg(F.when(F.array_contains("kinds", kind), bit)).alias(f"_may_{i}") for i, kind in enumerate(kinds)
    ]
    return found.groupBy(bitmap.row_of(place).alias("_row")).agg(*columns)


def find_secrets(
    documents: DataFrame, text_column: str = "text", rules: tuple[SecretRule, ...] = SECRET_RULES
) -> DataFrame:
    """Adds `secrets` to every row: its spans (start, order, end, kind) by start, then by the rules' order.

    Positions count characters; the end is exclusive. A null or empty text has
    no spans. Texts stay where they are: bitmaps of the candidates go to all
    tasks, and a text that they name by chance is searched without a match.
    A column of the name `secrets` is replaced.
    """
    indexed = [r for r in rules if trigram_query(r.pattern)]
    text = F.coalesce(F.col(text_column), F.lit(""))
    kept = documents.drop("secrets")
    found = cut_lineage(candidates(kept, text_column, tuple(indexed)))
    bits = bitmap.address_bits(found.count())
    bitmaps = cut_lineage(candidate_bitmaps(found, [r.kind for r in indexed], bits))
    place = bitmap.address(F.xxhash64(text_column), bits)
    parts = []
    for order, rule in enumerate(rules):
        spans = _spans(text, rule, order)
        if rule in indexed:
            spans = F.when(bitmap.is_set(F.col(f"_may_{indexed.index(rule)}"), place), spans)
        parts.append(spans)
    joined = kept.join(F.broadcast(bitmaps), bitmap.row_of(place) == F.col("_row"), "left")
    return joined.withColumn("secrets", F.sort_array(F.flatten(F.array_compact(F.array(*parts))))).drop(*bitmaps.columns)


def redact(documents: DataFrame, text_column: str = "text", spans_column: str = "secrets", mask: str = "[secret]") -> DataFrame:
    """Puts `mask` in the place of every span, once for spans that overlap."""
    text, end = F.col(text_column), F.length(text_column)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,size:int>>").alias("kept"))

    def add(seen: Column, span: Column) -> Column:
        before = F.struct(seen["at"].alias("start"), (span["start"] - seen["at"]).alias("size"))
        apart = (span["start"] >= seen["at"]) & ((span["start"] > 0) | (F.size(seen["kept"]) == 0))
        return F.struct(
            F.greatest(seen["at"], span["end"]).alias("at"),
            F.when(apart, F.concat(seen["kept"], F.array(before))).otherwise(seen["kept"]).alias("kept"),
        )

    def rest(seen: Column) -> Column:
        return F.concat(seen["kept"], F.array(F.struct(seen["at"].alias("start"), (end - seen["at"]).alias("size"))))

    pieces = F.transform(F.aggregate(spans_column, start, add, rest), lambda x: F.substring(text, x["start"] + 1, x["size"]))
    return documents.withColumn(text_column, F.when(F.size(spans_column) > 0, F.array_join(pieces, mask)).otherwise(text))


def _digest_text(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the three basic kinds, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents", "doc_id", "text"))
    basic = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(number, BASE_KINDS),
        F.sha2(_digest_text(basic).cast("binary"), 256).alias("base_sha256"),
        _digest_text(F.col("secrets")).alias("spans"),
    )
