"""Labelled corruption of event tables, one operator per anomaly kind.

Each kind is a ``Corruption``: column expressions for the values a hit record takes, built from
the record's own columns and its repeatable draws (xxhash64 of seed, salt and record key), so
output never depends on partitioning or order. Because one record gets at most one kind, the
corruptions of a dirty-table build are folded into a single flat projection (a CASE per column
over the kinds), which stays inside whole-stage code generation however many kinds are
registered. ``inject_duplicates`` adds the block-wise carry of ``carry_forward``.

The ``inject_*`` operators apply one kind to a table with its own hit draw and return the input
columns (corrupted where hit) plus ``hit`` and the kind's own columns. Payload-replacing kinds
add ``raw`` (the bytes that replace the whole message) and ``kind``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarflow.functions.draws import hash_bytes, randint, uniform
from bazaarflow.operators.lineage import CARRY_BLOCK, carry_forward
from bazaarflow.operators.routing import is_normal
from bazaarflow.schemas import (
    INJECTABLE_FIELDS,
    INJECTION_SUFFIXES,
    ISO_LOCAL_PATTERN,
    MALFORMED_JSON_TEXTS,
    NULLED_FIELDS,
    REMOVABLE_FIELDS,
)
from bazaarflow.sources.tables import RECORD_KEY

# Output pattern of event times written as text: ISO-8601 without zone, microseconds.
ISO_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _empty_names() -> Column:
    return F.array().cast("array<string>")


@dataclass
class Corruption:
    """What one anomaly kind does to a hit record.

    ``helpers`` are computed first (they may use the record's columns); ``values`` give the new
    value of a column for a hit record and may use the helpers. ``absent`` lists keys to leave
    out of the JSON, ``raw`` replaces the whole payload, ``name_json`` is an already escaped
    product name in bytes; ``extras`` are the kind's own output columns. ``labelled`` kinds set
    ``data_quality`` to the kind.
    """

    kind: str
    helpers: dict[str, Column] = field(default_factory=dict)
    values: dict[str, Column] = field(default_factory=dict)
    absent: Column | None = None
    raw: Column | None = None
    name_json: Column | None = None
    extras: dict[str, Column] = field(default_factory=dict)
    labelled: bool = True


# A corruption factory builds a kind's expressions for a seed and record key.
CorruptionFactory = Callable[[int, list], Corruption]


def _draw_hit(seed: int, kind: str, rate: float, key: Sequence[str]) -> Column:
    return uniform(seed, f"{kind}:hit", list(key)) < F.lit(float(rate))


def apply_one(df: DataFrame, c: Corruption, hit: Column) -> DataFrame:
    """Apply one kind: corrupted columns where ``hit``, plus ``hit`` and the kind's columns."""
    hit_col = F.coalesce(hit, F.lit(False))
    # helpers are evaluated for hit rows only
    staged = df.select("*", hit_col.alias("hit"), *[F.when(hit_col, e).alias(n) for n, e in c.helpers.items()])
    h = F.col("hit")
    values = dict(c.values)
    if c.labelled:
        values["data_quality"] = F.lit(c.kind)
    cols = [F.when(h, values[n]).otherwise(F.col(n)).alias(n) if n in values else F.col(n) for n in df.columns]
    out = [F.col("hit")]
    out += [F.when(h, e).alias(n) for n, e in c.extras.items()]
    if c.absent is not None:
        out.append(F.when(h, c.absent).otherwise(_empty_names()).alias("absent"))
    if c.raw is not None:
        out.append(F.when(h, c.raw).alias("raw"))
        out.append(F.when(h, F.lit(c.kind)).otherwise(F.col("data_quality")).alias("kind"))
    if c.name_json is not None:
        out.append(F.when(h, c.name_json).alias("name_json"))
    return staged.select(*cols, *out)


def apply_many(df: DataFrame, kind: Column, corruptions: Sequence[Corruption]) -> DataFrame:
    """Apply, per row, the corruption of that row's ``kind`` in one flat projection.

    Adds ``_absent``, ``_raw`` and ``_name_json``; labelled kinds set ``data_quality``.
    """
    # helpers are evaluated only for rows of their own kind
    helpers = [F.when(kind == F.lit(c.kind), e).alias(n) for c in corruptions for n, e in c.helpers.items()]
    staged = df.select("*", kind.alias("_k"), *helpers)
    k = F.col("_k")

    def case(pairs, default):
        out = None
        for name, v in pairs:
            out = F.when(k == F.lit(name), v) if out is None else out.when(k == F.lit(name), v)
        return default if out is None else out.otherwise(default)

    cols = []
    for n in df.columns:
        pairs = [(c.kind, c.values[n]) for c in corruptions if n in c.values]
        if n == "data_quality":
            pairs += [(c.kind, F.lit(c.kind)) for c in corruptions if c.labelled]
        cols.append(case(pairs, F.col(n)).alias(n) if pairs else F.col(n))
    absent = case([(c.kind, c.absent) for c in corruptions if c.absent is not None], _empty_names())
    raw = case([(c.kind, c.raw) for c in corruptions if c.raw is not None], F.lit(None).cast("binary"))
    name = case(
        [(c.kind, c.name_json) for c in corruptions if c.name_json is not None], F.lit(None).cast("binary")
    )
    return staged.select(*cols, absent.alias("_absent"), raw.alias("_raw"), name.alias("_name_json"))


def missing_fields(seed: int, key: list, fields: Sequence[str] = REMOVABLE_FIELDS) -> Corruption:
    """Exactly three distinct fields, chosen uniformly, are removed."""
    ranked = F.array_sort(
        F.array(*[F.struct(uniform(seed, f"missing_fields:{f}", key).alias("u"), F.lit(f).alias("f")) for f in fields])
    )
    chosen = F.transform(F.slice(ranked, 1, 3), lambda x: x["f"])
    helper = "_h_missing_fields"
    values = {f: F.when(~F.array_contains(F.col(helper), F.lit(f)), F.col(f)) for f in fields}
    return Corruption("missing_fields", helpers={helper: chosen}, values=values, absent=F.col(helper))


def extra_quotes(seed: int, key: list) -> Corruption:
    """Non-empty product_name, category and user_region gain stray double quotes."""
    values = {}
    for f in ("product_name", "category", "user_region"):
        c = F.col(f)
        wrapped = F.when(
            uniform(seed, f"extra_quotes:{f}", key) < 0.5, F.concat(F.lit('"'), c, F.lit('"'))
        ).otherwise(F.concat(c, F.lit('""')))
        values[f] = F.when(c.isNotNull() & (c != F.lit("")), wrapped).otherwise(c)
    return Corruption("extra_quotes", values=values)


def negative_price(seed: int, key: list) -> Corruption:
    """The price becomes minus its absolute value."""
    return Corruption("negative_price", values={"price_rub": -F.abs(F.col("price_rub"))})


def huge_price(seed: int, key: list) -> Corruption:
    """The price is multiplied by a whole factor from 100 to 10000, in 64 bits."""
    factor = randint(seed, "huge_price:factor", key, 100, 10000)
    price = F.try_multiply(F.col("price_rub").cast("long"), factor)
    return Corruption("huge_price", values={"price_rub": price}, extras={"factor": factor.cast("int")})


def future_timestamp(seed: int, key: list, clock_col: str = "metadata.generation_time") -> Corruption:
    """The event time becomes the producer clock plus 1 to 3650 days, as ISO text."""
    days = randint(seed, "future_timestamp:days", key, 1, 3650).cast("int")
    clock = F.try_to_timestamp(F.col(clock_col), F.lit(ISO_LOCAL_PATTERN))
    moved = F.date_format(F.timestamp_add("DAY", days, clock), ISO_TEXT_FORMAT)
    return Corruption("future_timestamp", values={"timestamp": moved}, extras={"days": days})


def malformed_json(seed: int, key: list, texts: Sequence[str] = MALFORMED_JSON_TEXTS) -> Corruption:
    """The whole payload becomes one of the broken JSON texts, with no label."""
    pick = randint(seed, "malformed_json:text", key, 1, len(texts)).cast("int")
    raw = F.encode(F.element_at(F.array(*[F.lit(t) for t in texts]), pick), "UTF-8")
    return Corruption("malformed_json", raw=raw, labelled=False)


def binary_garbage(seed: int, key: list, n_bytes: int = 50) -> Corruption:
    """The whole payload becomes ``n_bytes`` random bytes, with no key or label."""
    return Corruption("binary_garbage", raw=hash_bytes(seed, "binary_garbage:bytes", key, n_bytes), labelled=False)


def empty_record(seed: int, key: list) -> Corruption:
    """The whole payload becomes the empty JSON object."""
    return Corruption("empty_record", raw=F.encode(F.lit("{}"), "UTF-8"), labelled=False)


def null_values(seed: int, key: list) -> Corruption:
    """Eight business fields become explicit nulls and the session is left out."""
    values = {f: F.lit(None) for f in [*NULLED_FIELDS, "session_id"]}
    return Corruption("null_values", values=values, absent=F.array(F.lit("session_id")))


def sql_injection(
    seed: int, key: list, suffixes: Sequence[str] = INJECTION_SUFFIXES, fields: Sequence[str] = INJECTABLE_FIELDS
) -> Corruption:
    """One test string is appended to one non-null text field, both chosen uniformly."""
    present = F.filter(F.array(*[F.when(F.col(f).isNotNull(), F.lit(f)) for f in fields]), lambda x: x.isNotNull())
    n = F.size(present)
    pick = F.floor(uniform(seed, "sql_injection:field", key) * n).cast("int") + 1
    field_expr = F.when(n > 0, F.element_at(present, pick))
    suffix = F.element_at(
        F.array(*[F.lit(s) for s in suffixes]), randint(seed, "sql_injection:suffix", key, 1, len(suffixes)).cast("int")
    )
    hf, hs = "_h_sql_field", "_h_sql_suffix"
    old = F.coalesce(*[F.when(F.col(hf) == F.lit(f), F.col(f)) for f in fields])
    values = {f: F.when(F.col(hf) == F.lit(f), F.concat(F.col(f), F.col(hs))).otherwise(F.col(f)) for f in fields}
    return Corruption(
        "sql_injection",
        helpers={hf: field_expr, hs: suffix},
        values=values,
        extras={
            "field": F.col(hf),
            "suffix": F.when(F.col(hf).isNotNull(), F.col(hs)),
            "new_value": F.when(F.col(hf).isNotNull(), F.concat(old, F.col(hs))),
        },
    )


def _hex_byte(v: Column) -> Column:
    return F.lpad(F.hex(v), 2, "0")


def encoding_problem(seed: int, key: list, prefix: str = "Товар") -> Corruption:
    """The product name becomes ``prefix`` plus five characters, each a lone surrogate
    (probability 0.3) or a control character; ``name_bytes`` holds it as raw bytes."""
    pieces, escaped = [], []
    for i in range(5):
        surrogate = uniform(seed, f"encoding_problem:kind{i}", key) < 0.3
        sur_cp = randint(seed, f"encoding_problem:sur{i}", key, 0xD800, 0xDFFF)
        ctl_cp = randint(seed, f"encoding_problem:ctl{i}", key, 0x00, 0x1F)
        sur_hex = F.concat(
            F.lit("ED"),
            _hex_byte(F.lit(0x80) + F.shiftright(sur_cp, 6).bitwiseAND(0x3F)),
            _hex_byte(F.lit(0x80) + sur_cp.bitwiseAND(0x3F)),
        )
        pieces.append(F.when(surrogate, sur_hex).otherwise(_hex_byte(ctl_cp)))
        # inside a JSON string a control character is written as a \\u00XX escape
        escaped.append(
            F.when(surrogate, sur_hex).otherwise(F.hex(F.encode(F.format_string("\\u%04x", ctl_cp), "UTF-8")))
        )
    prefix_bytes = F.encode(F.lit(prefix), "UTF-8")
    hb, hj = "_h_enc_bytes", "_h_enc_json"
    return Corruption(
        "encoding_problem",
        helpers={
            hb: F.concat(prefix_bytes, F.unhex(F.concat(*pieces))),
            hj: F.concat(prefix_bytes, F.unhex(F.concat(*escaped))),
        },
        values={"product_name": F.col(hb).cast("string")},
        name_json=F.col(hj),
        extras={"name_bytes": F.col(hb)},
    )


def default_corruptions() -> dict[str, CorruptionFactory]:
    """Factories of the built-in kinds (duplicates are applied separately, last)."""
    return {
        "missing_fields": missing_fields,
        "extra_quotes": extra_quotes,
        "negative_price": negative_price,
        "huge_price": huge_price,
        "future_timestamp": future_timestamp,
        "malformed_json": malformed_json,
        "null_values": null_values,
        "sql_injection": sql_injection,
        "binary_garbage": binary_garbage,
        "encoding_problem": encoding_problem,
        "empty_record": empty_record,
    }


def _inject(df, factory, kind, rate, seed, key, hit):
    h = hit if hit is not None else _draw_hit(seed, kind, rate, key)
    return apply_one(df, factory(seed, list(key)), h)


def inject_missing_fields(df, rate=0.03, seed=42, key=RECORD_KEY, hit=None) -> DataFrame:
    """A hit record loses exactly three distinct fields chosen uniformly; ``absent`` lists them."""
    return _inject(df, missing_fields, "missing_fields", rate, seed, key, hit)


def inject_extra_quotes(df, rate=0.02, seed=42, key=RECORD_KEY, hit=None) -> DataFrame:
    """Each non-empty product_name, category and user_region of a hit record gains stray quotes."""
    return _inject(df, extra_quotes, "extra_quotes", rate, seed, key, hit)


def inject_negative_price(df, rate=0.01, seed=42, key=RECORD_KEY, hit=None) -> DataFrame:
    """A hit record's price becomes minus its absolute value."""
    return _inject(df, negative_price, "negative_price", rate, seed, key, hit)


def inject_huge_price(df, rate=0.005, seed=42, key=RECORD_KEY, hit=None) -> DataFrame:
    """A hit record's price is multiplied by a whole factor from 100 to 10000, in 64 bits."""
    wide = df.withColumn("price_rub", F.col("price_rub").cast("long"))
    return _inject(wide, huge_price, "huge_price", rate, seed, key, hit)


def inject_future_timestamp(df, rate=0.01, seed=42, key=RECORD_KEY, hit=None) -> DataFrame:
    """A hit record's event time becomes the producer clock plus 1 to 3650 days, as ISO text."""
    return _inject(df, future_timestamp, "future_timestamp", rate, seed, key, hit)


def inject_malformed_json(df, rate=0.015, seed=42, key=RECORD_KEY, hit=None) -> DataFrame:
    """A hit record's whole payload becomes one of the broken JSON texts, with no label."""
    return _inject(df, malformed_json, "malformed_json", rate, seed, key, hit)


def inject_binary_garbage(df, rate=0.003, seed=42, key=RECORD_KEY, hit=None) -> DataFrame:
    """A hit record's whole payload becomes 50 random bytes, with no key or label."""
    return _inject(df, binary_garbage, "binary_garbage", rate, seed, key, hit)


def inject_empty_record(df, rate=0.005, seed=42, key=RECORD_KEY, hit=None) -> DataFrame:
    """A hit record's whole payload becomes the empty JSON object."""
    return _inject(df, empty_record, "empty_record", rate, seed, key, hit)


def inject_null_values(df, rate=0.01, seed=42, key=RECORD_KEY, hit=None) -> DataFrame:
    """Eight business fields of a hit record become explicit nulls and the session is dropped."""
    return _inject(df, null_values, "null_values", rate, seed, key, hit)


def inject_sql_injection(df, rate=0.005, seed=42, key=RECORD_KEY, hit=None) -> DataFrame:
    """A hit record appends one test string to one of its non-null text fields, chosen uniformly."""
    return _inject(df, sql_injection, "sql_injection", rate, seed, key, hit)


def inject_encoding_problem(df, rate=0.01, seed=42, key=RECORD_KEY, hit=None) -> DataFrame:
    """A hit record's product name gets lone surrogates and control characters."""
    return _inject(df, encoding_problem, "encoding_problem", rate, seed, key, hit)


def inject_duplicates(
    df, rate=0.02, seed=42, key=RECORD_KEY, file_col="export_file", order_col="line_no", hit=None, keep=()
):
    """A drawn record with an earlier normal record in its file becomes a copy of the latest one.

    "Normal" is judged after injection: the first normal record of a file always stays normal,
    and a later drawn normal record becomes a copy (so it is no longer normal). Every field and
    the metadata are copied, the id gets '_dup' and the label becomes 'duplicate'. Columns in
    ``keep`` are never copied.
    """
    drawn = F.coalesce(hit, F.lit(False)) if hit is not None else _draw_hit(seed, "duplicate", rate, key)
    payload = [c for c in df.columns if c not in (file_col, order_col, *keep)]
    normal = is_normal(F.col("data_quality"))
    # A row can be copied when it stays normal after injection: normal and not drawn, or the
    # first normal row of its file (which has nothing earlier to copy, so it stays as it is).
    # Only line numbers are carried; the records to copy are fetched afterwards.
    lines = df.select(file_col, order_col, drawn.alias("_drawn"), normal.alias("_normal")).select(
        file_col,
        order_col,
        "_drawn",
        F.when(F.col("_normal") & ~F.col("_drawn"), F.col(order_col)).alias("_keep"),
        F.when(F.col("_normal"), F.col(order_col)).alias("_norm"),
    )
    found = carry_forward(
        lines,
        file_col,
        order_col,
        CARRY_BLOCK,
        running={"_local_keep": F.max("_keep")},
        carried={"_carry_keep": (F.max("_keep"), "max", False), "_first_norm": (F.min("_norm"), "min", True)},
    )
    first = F.when(F.col("_first_norm") < F.col(order_col), F.col("_first_norm"))
    source = F.greatest(F.col("_local_keep"), F.col("_carry_keep"), first)
    hits = found.filter(F.col("_drawn")).select(file_col, order_col, source.alias("_line")).filter(F.col("_line").isNotNull())
    records = df.select(file_col, F.col(order_col).alias("_line"), F.struct(*payload).alias("_copy"))
    copies = hits.join(records, [file_col, "_line"])
    staged = df.join(copies, [file_col, order_col], "left")
    hit_col = F.col("_line").isNotNull()
    new = {c: F.when(hit_col, F.col(f"_copy.{c}")).otherwise(F.col(c)) for c in payload}
    new["record_id"] = F.when(hit_col, F.concat(F.col("_copy.record_id"), F.lit("_dup"))).otherwise(F.col("record_id"))
    new["data_quality"] = F.when(hit_col, F.lit("duplicate")).otherwise(F.col("data_quality"))
    out_cols = [new[c].alias(c) if c in new else F.col(c) for c in df.columns]
    return staged.select(*out_cols, hit_col.alias("hit"), F.col("_line").cast("int").alias("source_line"))
