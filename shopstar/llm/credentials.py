"""Secret scan that weighs how widely each candidate is copied.

Candidates are found by pattern in every text. Their hashes are counted over the
whole corpus by distinct owners: a string that many owners wrote into texts of
their own is an example from a manual, one that few hold looks like a live
credential. Copies of one text count once, and so do the repositories of one
owner. Built from DataFrame functions only.

Only private keys cross line ends. Positions are characters from 0, end exclusive.
Null and empty texts hold no candidate; all null repositories count as one
owner. Repeated rows are each reported.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.llm.batches import written


@dataclass(frozen=True)
class Pattern:
    kind: str
    regex: str
    #: Group that holds the secret itself, and its least length.
    group: int = 0
    least: int = 1


BASE = [
    Pattern("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Pattern("access", r"AKIA[A-Z0-9]{14,}"),
    Pattern("hex", r"[0-9a-f]{16,}"),
]
#: What may stand between the lines of a key: line ends, also written as ``\n``, and
#: the quotes, comment signs or indentation of a file that embeds it.
BETWEEN = r"""(?:\\[nr]|[\s"'+>#*,])*+"""
#: A private key from its BEGIN line to its END line. A key whose END is cut off goes
#: as far as its lines do. Possessive, so long keys need no stack.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
    r"([^-]*+(?:-(?!----)[^-]*+)*+(?=-----END )"
    rf"|(?:{BETWEEN}(?:(?:Proc-Type|DEK-Info):[^\r\n\\]*+|[A-Za-z0-9+/=]{{32,}}+))++(?:{BETWEEN}[A-Za-z0-9+/=]*+\z)?)"
    r"(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"
)
#: Issuers' own formats: code-host and chat tokens, web tokens, private keys.
ISSUED = [
    Pattern(
        "issued",
        r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}",
    ),
    Pattern("issued", PRIVATE_KEY, 1, 32),
]
PATTERNS = [*BASE, *ISSUED]

#: Candidates of a text that are placed in one go.
PART = 512
#: A secret that more owners than this hold is a copied example. A live one may be
#: quoted by a few others, so two or three owners do not make an example.
MOST_OWNERS = 9


def _candidates(text: Column, rank: int, pattern: Pattern) -> Column:
    """All matches of a pattern. The text between matches gives their places."""
    regex = F.lit(pattern.regex)
    found = F.arrays_zip(
        F.transform(F.split(text, pattern.regex, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, regex, F.lit(0)), F.length).alias("size"),
        F.regexp_extract_all(text, regex, F.lit(pattern.group)).alias("value"),
    )
    none = F.expr("cast(array() as array<struct<start:int,rank:int,end:int,kind:string,value:string>>)")

    def step(seen: Column, match: Column) -> Column:
        start = seen["at"] + match["gap"]
        end = start + F.coalesce(match["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(pattern.kind).alias("kind"), match["value"].alias("value"))
        taken = F.length(match["value"]) >= pattern.least
        return F.struct(end.alias("at"), F.when(taken, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"]).alias("spans"))

    def next_part(parts: Column, part: Column) -> Column:
        began = F.struct(F.element_at(parts, -1)["at"].alias("at"), none.alias("spans"))
        return F.concat(parts, F.array(F.aggregate(part, began, step)))

    # an append copies the list, so long lists are built from parts
    cut = lambda all_found: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(all_found) - 1) / PART).cast("int")), lambda k: F.slice(all_found, k * PART + 1, PART)
    )
    parts = F.transform(F.array(found), cut)[0]
    spans = F.aggregate(parts, F.array(F.struct(F.lit(0).alias("at"), none.alias("spans"))), next_part, lambda parts: F.flatten(parts["spans"]))
    return F.when(text.rlike(pattern.regex), spans).otherwise(none)


def find_candidates(text: Column, patterns: list[Pattern] = PATTERNS) -> Column:
    """All candidates of a text by start, then in the patterns' order, each with
    its secret's hash instead of the secret. How a key is wrapped does not change
    its hash."""
    text = F.coalesce(text, F.lit(""))
    every = F.array_sort(F.concat(*[_candidates(text, k, p) for k, p in enumerate(patterns)]))
    secret = lambda s: F.xxhash64(F.regexp_replace(s["value"], r"\\[nr]|\s", "")).alias("secret")
    return F.transform(every, lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"], secret(s)))


def scan_secrets(
    docs: DataFrame, patterns: list[Pattern] = PATTERNS, repository: str = "source", most_owners: int = MOST_OWNERS,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """For every document its candidates, how many look live and how many are
    copied.

    A candidate looks live when at most ``most_owners`` owners hold its secret.
    Each distinct text counts for one of its owners only, so copying a text does
    not spread its secrets. A repository is named ``owner/name``, or just by its
    owner. Column ``spans`` has each candidate's
    ``start``, ``end``, ``kind`` and ``live``.
    """
    found = docs.select(
        F.monotonically_increasing_id().alias("row"), docs[id_column], F.xxhash64(docs[text_column]).alias("content"),
        F.coalesce(F.split(docs[repository].cast("string"), "/")[0], F.lit("")).alias("owner"),
        find_candidates(docs[text_column], patterns).alias("spans"),
    )
    found = written(found, "secrets")
    each = found.select("row", "content", "owner", F.explode("spans").alias("span"))
    # the owner a text counts for is picked by hash: a mirror of many texts is not picked for all
    holders = each.groupBy(F.col("span.secret").alias("secret"), "content").agg(F.min_by("owner", F.xxhash64("content", "owner")).alias("owner"))
    spread = holders.groupBy("secret").agg(F.count_distinct("owner").alias("owners"))
    judged = each.withColumn("secret", F.col("span.secret")).join(spread, "secret").select(
        "row",
        F.struct(
            "span.start", "span.rank", "span.end", "span.kind",
            (F.col("owners") <= most_owners).alias("live"),
        ).alias("span"),
    )
    spans = judged.groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("judged"))
    none = F.expr("cast(array() as array<struct<start:int,rank:int,end:int,kind:string,live:boolean>>)")
    return found.join(spans, "row", "left").select(
        id_column,
        F.coalesce("judged", none).alias("spans"),
        F.size(F.filter(F.coalesce("judged", none), lambda s: s["live"])).alias("n_live"),
        F.size(F.filter(F.coalesce("judged", none), lambda s: ~s["live"])).alias("n_copied"),
    )


def mask_live_secrets(docs: DataFrame, patterns: list[Pattern] = PATTERNS, repository: str = "source", mask: str = "[secret]") -> DataFrame:
    """The documents with every live-looking candidate replaced by ``mask``, each
    row by its own text. Only rows that hold a candidate are written and shuffled.
    """
    suspect = F.lit(False)
    for p in patterns:
        suspect = suspect | F.coalesce(F.col("text"), F.lit("")).rlike(p.regex)
    # ids may repeat or be null, so rows are matched by a number that is stored with them
    flagged = written(docs.where(suspect).select(F.monotonically_increasing_id().alias("number"), F.struct(*docs.columns).alias("doc")), "flagged")
    scanned = flagged.select("number", F.col("doc")["text"].alias("text"), F.col("doc")[repository].alias("repository"))
    live = F.filter("spans", lambda s: s["live"])
    found = scan_secrets(scanned, patterns, "repository", id_column="number").where("n_live > 0").select("number", live.alias("live"))
    cut = F.aggregate(
        "live",
        F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda seen, s: F.when(s["end"] <= seen["at"], seen).otherwise(
            F.struct(
                F.when(s["start"] < seen["at"], seen["text"])
                .otherwise(F.concat(seen["text"], F.substring(F.col("text"), seen["at"] + 1, s["start"] - seen["at"]), F.lit(mask))).alias("text"),
                s["end"].alias("at"),
            )
        ),
        lambda seen: F.concat(seen["text"], F.substring(F.col("text"), seen["at"] + 1, F.length("text"))),
    )
    masked = flagged.join(found, "number", "left").select("doc", "live", F.col("doc")["text"].alias("text"))
    text = F.when(F.col("live").isNotNull(), cut).otherwise(F.col("text"))
    return docs.where(~suspect).unionByName(masked.select(*[(text if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns]))


def span_digest(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
