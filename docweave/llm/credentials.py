"""Secrets in texts: certain ones by form, weak ones only where the parts of a credential meet.

Keyword assignments, access keys and long hexadecimal strings are reported by
themselves.  A login name, a bare random-looking string or a service address says
little alone; such weak parts are reported when a join finds the parts that complete
them in the same scope (a stretch of text without blank lines), however far away.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.plans.joins import with_row_key
from docweave.session import ship_package

#: Forms that are reported alone, in the order in which kinds are listed, with the least length of the group that counts.
CERTAIN = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: Forms that need company.
WEAK = {
    "login": (r"""(?i:\b(?:user(?:name)?|login|client_id|account)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9_.@-]{3,})""", 0, 0),
    "random": (r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])", 0, 0),
    "address": (r"(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|s3|redis|mongodb)://[^\s\"'<>]{3,}", 0, 0),
}
KINDS = (*CERTAIN, *WEAK)
#: The part of a credential that each kind is.
ROLE = {"assign": "secret", "hex": "secret", "random": "secret", "access": "name", "login": "name", "address": "place"}
#: The parts that must be in the same scope before a weak kind is reported.
NEEDS = {"login": ("secret",), "random": ("name",), "address": ("name", "secret")}

_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("scope", pa.int32())]))


def find_parts(text: str, forms: list[tuple[int, re.Pattern, int, int]]) -> list[dict]:
    """All parts of a text, each with its scope's number; offsets count code points."""
    found = [
        {"start": m.start(), "kind": kind, "end": m.end()}
        for kind, form, group, least in forms
        for m in form.finditer(text)
        if m.end(group) - m.start(group) >= least
    ]
    if found:
        breaks = [m.start() for m in re.finditer(r"\n\s*\n", text)]
        for part in found:
            part["scope"] = bisect(breaks, part["start"])
    return found


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forms = [(i, re.compile(p, re.ASCII), g, n) for i, (p, g, n) in enumerate([*CERTAIN.values(), *WEAK.values()])]
    for batch in batches:
        found = [find_parts(text.as_py() or "", forms) for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, _SPANS)], names=["id", "parts"])


def _one_of(kinds: tuple[str, ...], column: str) -> Column:
    return F.col(column).isin([KINDS.index(k) for k in kinds])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, an array of ``(start, kind, end)`` in text order.

    ``kind`` is a position in ``KINDS``; offsets are code points, the end exclusive.
    Null, empty and clean texts have an empty array.  Repeated rows each give a row.
    An empty table gives an empty result; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    found = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(_parts, f"id {kind}, parts array<struct<start:int,kind:int,end:int,scope:int>>")
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    parts = found.select("row", F.explode("parts").alias("p")).select("row", "p.*")
    roles = {role: tuple(k for k in KINDS if ROLE[k] == role) for role in ROLE.values()}
    scopes = parts.groupBy("row", "scope").agg(*(F.bool_or(_one_of(kinds, "kind")).alias(role) for role, kinds in roles.items()))
    met = parts.where(_one_of(tuple(WEAK), "kind")).join(scopes, ["row", "scope"])
    complete = F.lit(False)
    for name, needs in NEEDS.items():
        here = F.col("kind") == KINDS.index(name)
        for role in needs:
            here &= F.col(role)
        complete |= here
    linked = (
        met.where(complete)
        .groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("linked"))
    )
    certain = F.transform(
        F.filter("parts", lambda p: p["kind"] < len(CERTAIN)),
        lambda p: F.struct(p["start"].alias("start"), p["kind"].alias("kind"), p["end"].alias("end")),
    )
    return found.join(linked, "row", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("linked").isNull(), F.array_sort(certain))
        .otherwise(F.array_sort(F.concat(certain, "linked"))).alias("spans"),
    )


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","
    )


def secret_digests(found: DataFrame) -> DataFrame:
    """Replace ``spans`` by the number of each certain kind, a digest of the certain spans, and all spans as text."""
    certain = F.filter("spans", lambda s: s["kind"] < len(CERTAIN))

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    counts = {f"n_{name}": count(kind) for kind, name in enumerate(CERTAIN)}
    return found.withColumns(
        counts | {"base_sha256": F.sha2(spans_text(certain).cast("binary"), 256), "spans": spans_text(F.col("spans"))}
    )


def mask_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every reported span of ``text_col`` replaced by ``mask``; columns and rows stay as they are.

    Every row is masked by its own spans, whether or not it has an id or shares it.
    """
    keyed = with_row_key(docs, "_key")
    spans = find_secrets(keyed, "_key", text_col).where(F.size("spans") > 0).withColumnRenamed("spans", "_spans")
    start = lambda acc, s: F.greatest(acc["at"], s["start"])
    covered = F.aggregate(
        "_spans",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["end"] <= acc["at"], acc["text"])
            .otherwise(F.concat(acc["text"], F.substring(text_col, acc["at"] + 1, start(acc, s) - acc["at"]), F.lit(mask)))
            .alias("text"),
        ),
        lambda acc: F.concat(acc["text"], F.substring(text_col, acc["at"] + 1, F.length(text_col))),
    )
    return keyed.join(spans, "_key", "left").select(
        *(F.when(F.col("_spans").isNull(), F.col(c)).otherwise(covered).alias(c) if c == text_col else F.col(c)
          for c in docs.columns)
    )
