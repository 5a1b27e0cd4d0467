"""Finding credentials in texts, and telling live ones from copied examples.

Known forms (password assignments, access keys, long hex strings) are always
reported. A long token without such a form is only a candidate. Its hash is
counted over the whole corpus by distinct repositories and owners: a value that
many owners have is an example that people copy, one that stays with one or two
owners looks live and is reported too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostat.llm.exprs import BLOCK, fold_to_list, free_name, let
from velostat.plans.io import write_and_read
from velostat.session import new_run_dir

# Kind, pattern, the group that holds the secret and its least length, in the order of reports.
KNOWN_FORMS = [
    (
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]
# Forms that start with a cheap test: without this many characters in a row there is no match that counts.
_HINTS = {"hex": r"[0-9a-f]{32}"}

# A bare token: 20 characters or more with a digit, a lower-case and an upper-case letter.
BARE = "bare"
BARE_FORM = r"[A-Za-z0-9+/_=-]{20,}"

FINDING = "array<struct<start:int,rank:int,kind:string,end:int,secret_start:int,hash:bigint>>"


def _mixed(secret: Column) -> Column:
    return secret.rlike("[0-9]") & secret.rlike("[a-z]") & secret.rlike("[A-Z]")


def _matches(
    text: Column, rank: int, kind: str, pattern: str, group: int, least: int, usable: Callable[[Column], Column] = lambda secret: F.lit(True)
) -> Column:
    """Every match with a long enough and usable secret, by code points, end exclusive.

    What split() leaves between the matches, and the matches, add up to the
    text, so their lengths give the places.
    """

    def placed(gaps: Column, found: Column, secrets: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.lit(None).cast(FINDING).alias("spans"))
        start = start.withField("spans", F.array().cast(FINDING))

        def step(acc: Column, i: Column) -> Column:
            first = acc["at"] + F.length(gaps[i])
            end = first + F.length(found[i])
            span = F.struct(
                first.alias("start"),
                F.lit(rank).alias("rank"),
                F.lit(kind).alias("kind"),
                end.alias("end"),
                (end - F.length(secrets[i])).alias("secret_start"),
                F.xxhash64(secrets[i]).alias("hash"),
            )
            longer = F.concat(acc["spans"], F.array(span))
            return F.struct(
                end.alias("at"),
                F.when((F.length(secrets[i]) >= least) & usable(secrets[i]), longer).otherwise(acc["spans"]).cast(FINDING).alias("spans"),
            )

        return let(F.sequence(F.lit(0), F.size(found) - 1), lambda each: fold_to_list(each, start, "spans", step)["spans"])

    every = lambda g: F.regexp_extract_all(text, F.lit(pattern), F.lit(g))
    spans = let(
        F.struct(F.split(text, pattern).alias("gaps"), every(0).alias("found"), every(group).alias("secrets")),
        lambda x: placed(x["gaps"], x["found"], x["secrets"]),
    )
    return F.when(text.rlike(_HINTS.get(kind, pattern)), spans).otherwise(F.array().cast(FINDING))


def _findings(text: Column) -> Column:
    """Known forms, and bare tokens that touch none of them, by start and kind.

    One pass in the order of their starts: a bare token waits until the next
    finding shows whether it begins inside the token.
    """
    known = [_matches(text, i, *form) for i, form in enumerate(KNOWN_FORMS)]
    bare = _matches(text, len(KNOWN_FORMS), BARE, BARE_FORM, 0, 20, _mixed)

    def step(acc: Column, x: Column) -> Column:
        is_bare, waits = x["kind"] == BARE, F.size(acc["waiting"]) > 0
        touched = ~is_bare & waits & (x["start"] < F.get(acc["waiting"], F.lit(0))["end"])
        done = F.when(waits & ~touched, F.concat(acc["spans"], acc["waiting"])).otherwise(acc["spans"])
        one = F.array(x).cast(FINDING)
        return F.struct(
            F.when(is_bare, done).otherwise(F.concat(done, one)).cast(FINDING).alias("spans"),
            F.when(is_bare & (acc["reach"] <= x["start"]), one).otherwise(none).alias("waiting"),
            F.when(is_bare, acc["reach"]).otherwise(F.greatest(acc["reach"], x["end"])).alias("reach"),
        )

    none = F.array().cast(FINDING)
    start = F.struct(none.alias("spans"), none.alias("waiting"), F.lit(0).alias("reach"))
    apart = lambda every: let(fold_to_list(every, start, "spans", step), lambda acc: F.concat(acc["spans"], acc["waiting"]))
    return let(
        F.struct(F.concat(*known).alias("known"), bare.alias("bare")),
        lambda x: F.when(F.size(x["bare"]) == 0, F.sort_array(x["known"])).otherwise(
            let(F.sort_array(F.concat(x["known"], x["bare"])), apart)
        ),
    )


def scan_secrets(
    df: DataFrame, text: str = "text", repository: str = "doc_id", owner: str = "source", example_owners: int = 3
) -> DataFrame:
    """df's other columns with findings: the secrets in each row's text, by start and kind.

    A finding has start, rank (of its kind), kind, end, secret_start, hash,
    repositories and owners (how many have this value) and live (fewer than
    example_owners owners). Places are code points from 0, end exclusive. Known
    forms are all reported, bare tokens only if live. Every row of df stays,
    repeated rows too; a NULL text has no findings, and a NULL repository or
    owner counts as one of its own. The text column itself is left out.
    """
    spark = df.sparkSession
    row = free_name(df, "scan_row")
    kept = [c for c in df.columns if c not in (text, "findings")]
    scanned = df.select(
        *kept,
        F.monotonically_increasing_id().alias(row),
        _findings(F.coalesce(F.col(text), F.lit(""))).alias("findings"),
        F.xxhash64(F.col(repository).isNull(), repository).alias(f"{row}_repository"),
        F.xxhash64(F.col(owner).isNull(), owner).alias(f"{row}_owner"),
    )
    # Stored, as the texts are too long to be searched twice.
    stored = write_and_read(spark, scanned, new_run_dir(spark, "secret_scan"))
    each = stored.select(
        F.col(row).alias("row"),
        F.col(f"{row}_repository").alias("repository"),
        F.col(f"{row}_owner").alias("owner"),
        F.explode("findings").alias("finding"),
    )
    # Grouping by value and repository, then by value and owner, folds a widely copied value before each shuffle.
    held = (
        each.groupBy(F.col("finding.hash").alias("hash"), "repository", "owner").agg(F.lit(1).alias("one"))
        .groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("hash").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))
    )
    # Stored, so that Spark knows its size and can split the findings of a widely copied value.
    held = write_and_read(spark, held, new_run_dir(spark, "secret_owners"))
    live = F.col("owners") < example_owners
    judged = (
        each.join(held, each["finding.hash"] == held["hash"])
        .where(live | (F.col("finding.kind") != BARE))
        .groupBy("row")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("finding.*", "repositories", "owners", live.alias("live")))
            ).alias("judged")
        )
    )
    none = F.array().cast(judged.schema["judged"].dataType)
    return stored.join(judged, stored[row] == judged["row"], "left").select(
        *kept, F.coalesce("judged", none).alias("findings")
    )


def without_secrets(text: Column, findings: Column, mark: str = "[secret]") -> Column:
    """text with the secret part of each finding replaced by mark; touching ones by one mark each.

    Finding a place in a text means reading up to it, so the stretch that holds
    a block of findings is cut out first, and they are cut out of that.
    """
    cut = lambda whole, start, end: F.substr(whole, start + 1, end - start)

    def mask(spans: Column) -> Column:
        def mask_block(acc: Column, first: Column) -> Column:
            own = F.slice(spans, first, BLOCK)
            stretch = cut(text, acc["at"], F.greatest(acc["at"], F.array_max(own["end"])))

            def step(inner: Column, x: Column) -> Column:
                part = F.array(cut(inner["stretch"], inner["at"] - acc["at"], x["start"] - acc["at"]))
                return F.struct(
                    F.greatest(inner["at"], x["end"]).alias("at"),
                    F.when(x["start"] >= inner["at"], F.concat(inner["parts"], part)).otherwise(inner["parts"]).alias("parts"),
                    inner["stretch"].alias("stretch"),
                )

            begin = F.struct(acc["at"].alias("at"), F.array().cast("array<string>").alias("parts"), stretch.alias("stretch"))
            return let(
                F.aggregate(own, begin, step),
                lambda x: F.struct(x["at"].alias("at"), F.concat(acc["parts"], F.array(x["parts"])).alias("parts")),
            )

        begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<string>>").alias("parts"))
        last = lambda acc: F.array(cut(text, acc["at"], F.length(text)))
        return F.aggregate(
            F.sequence(F.lit(1), F.size(spans), F.lit(BLOCK)),
            begin,
            mask_block,
            lambda acc: F.array_join(F.concat(F.flatten(acc["parts"]), last(acc)), mark),
        )

    spans = F.transform(findings, lambda x: F.struct(x["secret_start"].alias("start"), x["end"].alias("end")))
    return F.when(findings.isNotNull() & (F.size(findings) > 0), let(F.sort_array(spans), mask)).otherwise(text)
