"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Spans that match a kind's base pattern and pass its rule (valid address parts, the
Luhn checksum, a plausible number of digits) are always reported.  Wider patterns
propose further forms: phone numbers without a plus, mail addresses with the
signs spelled out, IPv6 addresses and cards with other separators.  Boosted trees
decide by format and context on these and on the base spans that fail their rule.
They learn from made-up examples, and the threshold of each pattern is calibrated
on examples that they have not seen, so what is found in a text does not depend on
the other texts of the table.

Only DataFrame functions and Spark ML run on the executors.
"""

from __future__ import annotations

import random

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundtrace.llm.tables import text_table
from fundtrace.session import checkpointed

KINDS = ("email", "ip", "card", "phone")

#: Possessive repeats and the look behind keep the search linear on long runs; they find the same spans.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for the pattern to be worth trying.
SIGNS = {"email": "@", "ip": ".", "card": "", "phone": "+"}

#: Wider patterns, by kind.  What they find is only reported if the trees agree.
WIDER = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++(?:\s?@\s?|\s?[\[({<]\s?at\s?[\])}>]\s?|\sat\s)[a-z0-9-]++(?:(?:\.|\s?[\[({<]\s?dot\s?[\])}>]\s?|\sdot\s)[a-z0-9-]++)++",
    "ip": r"(?<![0-9A-Za-z:.])(?:[0-9A-Fa-f]{1,4}+|(?=::))(?::[0-9A-Fa-f]{0,4}+){2,7}+(?![0-9A-Za-z:])",
    "card": r"(?<![0-9])[0-9]{4}+(?:[\x20._/-]{1,3}+[0-9]{2,7}+){2,4}+(?![0-9])",
    "phone": r"(?<![0-9A-Za-z+.,:/-])(?:(?:\([0-9]{1,5}+\)|[0-9]{2,5}+)(?:[\x20./-]{1,2}+[0-9]{2,8}+){1,5}+|\([0-9]{1,5}+\)[0-9]{4,10}+|[0-9]{9,15}+)(?![0-9A-Za-z])",
}
WIDER_SIGNS = {
    "email": r"\s@|@\s|[\[({<]\s?[aA][tT]\s?[\])}>]|\s[dD][oO][tT]\s",
    "ip": r":[0-9A-Fa-f]{0,4}:",
    "card": r"[0-9]{4}[\x20._/-]{1,3}[0-9]{2}",
    "phone": r"[0-9][\x20)./-]{1,3}[0-9]{2}|[0-9]{9}",
}
FORMS = [(k, k, PATTERNS[k]) for k in KINDS] + [(f"wider {k}", k, WIDER[k]) for k in KINDS]

ADDRESS = r"^0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}$"
FEATURES = ("form_number", "formed", "marks", "other_cue", "length", "digits", "gaps", "letters", "space_before", "space_after", "cue")
CUES = r"(?i)(?:card|visa|phone|call|tel|fax|mail|contact|address|ip)[^A-Za-z0-9]*$"
OTHER_CUES = r"(?i)(?:order|invoice|item|part|version|release|isbn|page|pages|total|from|between|on|date|time|lap|ratio)[^A-Za-z0-9]*$"
SPELLED_OUT = r"(?i)[\[({<]\s?at\s?[\])}>]|\s@|@\s|\sat\s.*(?:\sdot\s|[\[({<]\s?dot)"
IPV6 = r"^(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?!.*::.*::)(?=.*::)(?=.*[0-9])[0-9A-Fa-f:]+)$"

EXAMPLES = 4000
PRECISION = 0.98


def proposals(docs: DataFrame) -> DataFrame:
    """``doc_id, tie, form, kind, start, end, span, before, after, valid`` of every proposed span.

    Positions count code points, the end is exclusive, and ``tie`` is the hash
    of the text.  Rows that are alike propose their spans once.
    """
    text = F.col("text")

    def of_form(form: str, kind: str, pattern: str) -> Column:
        found = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("span"), F.split(text, pattern).alias("gap"))
        numbered = F.transform(found, lambda f, i: F.struct(F.lit(form).alias("form"), F.lit(kind).alias("kind"), i.alias("number"), f["span"].alias("span"), F.char_length(f["gap"]).alias("gap"), F.right(f["gap"], F.lit(24)).alias("before"), F.left(f["gap"], F.lit(1)).alias("opens")))
        worth = F.contains(text, F.lit(SIGNS[kind])) & F.regexp_like(text, F.lit("[0-9@]")) if form == kind else F.regexp_like(text, F.lit(WIDER_SIGNS[kind]))
        return F.when(worth & F.regexp_like(text, F.lit(pattern)), numbered)

    none = F.array().cast("array<struct<form:string,kind:string,number:int,span:string,gap:int,before:string,opens:string>>")
    rows = docs.select("doc_id", F.xxhash64("text").alias("tie"), F.explode(F.concat(*(F.coalesce(of_form(*f), none) for f in FORMS))).alias("s")).select("doc_id", "tie", "s.*").distinct()
    along = Window.partitionBy("doc_id", "tie", "form").orderBy("number")
    end = F.sum(F.col("gap") + F.coalesce(F.char_length("span"), F.lit(0))).over(along)
    rows = rows.withColumn("end", end).withColumn("after", F.coalesce(F.lead("opens").over(along), F.lit(""))).where(F.col("span").isNotNull())
    digits = F.regexp_replace("span", "[^0-9]", "")
    n = F.length(digits)
    valid = (
        F.when(F.col("form") != F.col("kind"), False)
        .when(F.col("kind") == "email", True)
        .when(F.col("kind") == "ip", F.regexp_like("span", F.lit(ADDRESS)))
        .when(F.col("kind") == "card", F.when(n.between(14, 19), F.call_function("luhn_check", digits)).otherwise(False))
        .otherwise(n.between(10, 15))
    )
    return rows.select("doc_id", "tie", "form", "kind", (F.col("end") - F.char_length("span")).alias("start"), "end", "span", "before", "after", valid.alias("valid"))


def described(spans: DataFrame) -> DataFrame:
    """``spans`` with the trees' ``features``."""
    count = lambda pattern: F.regexp_count("span", F.lit(pattern)).cast("double")
    order = F.array(*(F.lit(f) for f, _, _ in FORMS))
    digits = F.regexp_replace("span", "[^0-9]", "")
    n = F.length(digits)
    formed = (
        F.when(F.col("kind") == "email", F.regexp_like("span", F.lit(SPELLED_OUT)))
        .when(F.col("kind") == "ip", F.regexp_like("span", F.lit(IPV6)))
        .when(F.col("kind") == "card", F.when(n.between(14, 19), F.call_function("luhn_check", digits)).otherwise(False))
        .otherwise(n.between(10, 15))
    )
    rows = spans.withColumns(
        {
            "form_number": F.array_position(order, F.col("form")).cast("double"), "formed": formed.cast("double"), "marks": count(r"[(\[]"),
            "other_cue": F.regexp_like("before", F.lit(OTHER_CUES)).cast("double"), "length": F.char_length("span").cast("double"),
            "digits": count("[0-9]"), "gaps": count("[^0-9A-Za-z]+"), "letters": count("[A-Za-z]"),
            "space_before": F.regexp_like("before", F.lit(r"(?:^|\s)$")).cast("double"), "space_after": F.regexp_like("after", F.lit(r"^(?:\s|$)")).cast("double"),
            "cue": F.regexp_like("before", F.lit(CUES)).cast("double"),
        }
    )
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows).drop(*FEATURES)


def examples(count: int = EXAMPLES) -> list[tuple[int, str, str | None, str | None]]:
    """``(number, text, kind, span)`` of made-up texts, half of them with personal data; the others have none."""
    pick = random.Random(7)
    digits = lambda n: "".join(pick.choices("0123456789", k=n))
    name = lambda: "".join(pick.choices("abcdefghiklmnoprstuvw", k=pick.randint(2, 9)))
    hexes = lambda: f"{pick.randrange(1 << 16):x}"

    def card() -> str:
        number = pick.choice("3456") + digits(14)
        doubled = sum(sum(divmod(int(d) * 2, 10)) if k % 2 == 0 else int(d) for k, d in enumerate(number))
        return number + str(-doubled % 10)

    def grouped(number: str, sizes: tuple[int, ...], gap: str) -> str:
        ends = [sum(sizes[: k + 1]) for k in range(len(sizes))]
        return gap.join(number[e - size : e] for e, size in zip(ends, sizes))

    def phone() -> str:
        area, rest = digits(3), grouped(digits(7), (3, 4), pick.choice("- ."))
        return pick.choice([f"({area}) {rest}", f"({area}){rest}", f"{area}-{rest}", f"{area} {rest}", f"0{digits(2)} {digits(4)} {digits(4)}"])

    def mail() -> str:
        at, dot = pick.choice([(" [at] ", " [dot] "), ("(at)", "(dot)"), (" at ", " dot "), ("[at]", "."), (" (at) ", "."), (" @ ", ".")])
        return f"{name()}{pick.choice(['', '.' + name(), digits(2)])}{at}{name()}{dot}{pick.choice(['com', 'org', 'net', 'de'])}"

    def address() -> str:
        parts = [hexes() for _ in range(8)]
        return ":".join(parts) if pick.random() < 0.5 else f"2{digits(3)}:{':'.join(parts[: pick.randint(1, 4)])}::{hexes()}"

    personal = {
        "email": (mail, ("mail", "contact", "write to", "or", "")),
        "ip": (address, ("ip", "address", "host", "from", "")),
        "card": (lambda: grouped(card(), (4, 4, 4, 4), pick.choice([".", "/", "_", "  ", " - "])), ("card", "visa", "paid with", "")),
        "phone": (phone, ("call", "phone", "tel", "fax", "or", "")),
    }
    others = [
        lambda: f"look at {name()}.{name()}", lambda: f"{name()} at {name()}.com", lambda: f"time {digits(2)}:{digits(2)}:{digits(2)}", lambda: f"{name()} {digits(2)}:{digits(2)}:{digits(2)}",
        lambda: f"on 20{digits(2)}-{digits(2)}-{digits(2)}", lambda: f"{digits(2)}.{digits(2)}.20{digits(2)}", lambda: f"pages {digits(3)}-{digits(3)}", lambda: f"{digits(4)} {digits(4)} {digits(4)}",
        lambda: f"order {digits(pick.randint(9, 15))}", lambda: f"{name()} {digits(pick.randint(9, 16))}", lambda: f"invoice {digits(3)}-{digits(3)}-{digits(4)}", lambda: f"isbn 978-{digits(1)}-{digits(4)}-{digits(4)}-{digits(1)}",
        lambda: f"version {digits(1)}.{digits(2)}.{digits(3)}.{digits(4)}", lambda: f"item {grouped(digits(16), (4, 4, 4, 4), pick.choice('./_ '))}", lambda: f"{name()} +{digits(pick.randint(2, 8))}", lambda: f"{digits(2)} {digits(3)} {digits(3)}",
    ]
    rows = []
    for k in range(count):
        kind, span = None, None
        if k % 2:
            kind = KINDS[k // 2 % len(KINDS)]
            make, cues = personal[kind]
            span, cue = make(), pick.choice(cues)
            middle = f"{cue}{pick.choice([' ', ': '])}{span}" if cue else f"{name()}, {span}"
        else:
            middle = others[k // 2 % len(others)]()
        rows.append((k, f"{name()} {name()}, {middle}{pick.choice(['', '.', ',', ' ;'])} {name()}", kind, span))
    return rows


def added_spans(spans: DataFrame) -> DataFrame:
    """Proposals that fail their rule, or have none, but score like personal data.

    Three quarters of the :func:`examples` train the trees and one quarter calibrates them.
    """
    known = spans.sparkSession.createDataFrame(examples(), "doc_id bigint, text string, true_kind string, true_span string").repartition(4, "doc_id")
    label = F.coalesce((F.col("kind") == F.col("true_kind")) & (F.col("span") == F.col("true_span")), F.lit(False)).cast("double")
    sample = described(proposals(known).where(~F.col("valid")).join(known.drop("text"), "doc_id").withColumn("label", label))
    sample = checkpointed(sample.select("form", "label", "features", (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).alias("calibrates")).coalesce(1))
    model = GBTClassifier(maxIter=10, maxDepth=5, seed=7, cacheNodeIds=False).fit(sample.where(~F.col("calibrates")))
    score = F.round(vector_to_array("probability")[1], 2).alias("score")
    curve = model.transform(sample.where("calibrates")).groupBy("form", score).agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("hits"))
    above = Window.partitionBy("form").orderBy(F.desc("score"))
    curve = curve.select("form", "score", (F.sum("hits").over(above) / F.sum("n").over(above)).alias("precision"), F.sum("hits").over(above).alias("hits"))
    thresholds = curve.where((F.col("precision") >= PRECISION) & (F.col("hits") >= 20)).groupBy("form").agg(F.min("score").alias("threshold")).collect()
    chosen = F.lit(False)
    for r in thresholds:
        chosen = chosen | ((F.col("form") == r["form"]) & (F.round(vector_to_array("probability")[1], 2) >= r["threshold"]))
    rows = described(spans.where(~F.col("valid") & (F.char_length("span") >= 7)))
    return model.transform(rows).where(chosen).select("doc_id", "tie", "kind", "start", "end").distinct()


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` of every row of ``docs`` (``doc_id``, ``text``).

    Both are arrays of ``start, place, kind, end`` in order of start and then kind.
    ``base`` has the spans that pass their rule; ``spans`` adds those that the
    trees choose and that overlap none of them; of added ones that overlap, the longest stays.  Null texts count as empty;
    repeated rows each get a row.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spans = checkpointed(proposals(docs))
    both = spans.where("valid").select("doc_id", "tie", "kind", "start", "end", F.lit(True).alias("base")).unionByName(added_spans(spans).withColumn("base", F.lit(False)))
    place = F.array_position(F.array(*(F.lit(k) for k in KINDS)), F.col("kind"))
    span = F.struct("start", place.alias("place"), "kind", "end")
    collected = both.groupBy("doc_id", "tie").agg(F.array_sort(F.collect_list(F.when(F.col("base"), span))).alias("base"), F.array_sort(F.collect_list(F.when(~F.col("base"), span))).alias("more"))
    meet = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    size = lambda m: F.struct(m["end"] - m["start"], m["start"], m["place"])
    apart = F.filter("more", lambda m: ~F.exists("base", lambda b: meet(b, m)) & ~F.exists("more", lambda o: meet(o, m) & (size(o) > size(m))))
    collected = collected.select(F.col("doc_id").alias("id"), F.col("tie").alias("of"), "base", F.when(F.size("more") > 0, F.array_sort(F.concat("base", apart))).otherwise(F.col("base")).alias("spans"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("tie"))
    return rows.join(collected, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("tie") == F.col("of")), "left").select("doc_id", "base", "spans")


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined; empty for null."""
    return F.coalesce(F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","), F.lit(""))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: how many spans of each kind pass their rule, a digest of those, and all spans found."""
    found = personal_data(text_table(spark, data_dir, "documents", ["doc_id", "text"]))

    def count(kind: str) -> Column:
        return F.coalesce(F.size(F.filter("base", lambda s: s["kind"] == kind)), F.lit(0)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
