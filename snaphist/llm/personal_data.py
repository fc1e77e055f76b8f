"""Find e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Fixed rules find what is certain. Further candidates (numbers that fail a check, phone
numbers without a country code, addresses written as "name at host dot com") are judged by
weak supervision: labelers that look at a span's form, at word lists and at its
surroundings vote for it, against it, or abstain. Expectation-maximisation estimates from the
votes alone how reliable each labeler is for each kind. The resulting probabilities train
the final classifier, which sees only a span's shape and surroundings and so also judges
spans on which the labelers are silent.

All work on texts and spans is done by built-in SQL functions. The driver only sees counts: of
patterns of votes (at most 3 ** labelers for a kind) and of values of features (a few
hundred).
"""

from __future__ import annotations

from functools import reduce
from math import exp, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaphist.operators.common import materialize

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
NAME = "A-Za-z0-9._%+-"
#: The certain patterns. Possessive quantifiers keep long runs of letters or digits linear: a match
#: starts where a run starts, or where the match before it ended.
CERTAIN = (
    rf"(?:\G|(?<![{NAME}]))[{NAME}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    r"[0-9](?:[\x20-]?[0-9])++",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)
#: Patterns of further candidates: addresses that are spelled out, and numbers in groups or of card length.
AT = r"(?:\x20?[\[({]\x20?(?:at|@)\x20?[\])}]\x20?|\x20at\x20)"
DOT = r"(?:\x20?[\[({]\x20?(?:dot|\.)\x20?[\])}]\x20?|\x20dot\x20|\.)"
ABROAD = r"\+[0-9]{1,3}[\x20.-]?\(?[0-9]{2,4}\)?(?:[\x20.-][0-9]{3,8}){1,2}(?![0-9])"
AT_HOME = r"(?<![0-9.])\(?[0-9]{2,5}\)?(?:[\x20./-][0-9]{2,5}){1,4}(?![0-9])"
POSSIBLE = (rf"(?<![{NAME}])[{NAME}]++{AT}[A-Za-z0-9-]++(?:{DOT}[A-Za-z0-9-]++)++", rf"{ABROAD}|(?<![0-9])[0-9]{{13,19}}(?![0-9])|{AT_HOME}")

#: Words before a span that speak for its kind, and words that speak against any.
CUES = (
    "e-?mail|mail|write|contact|courriel|correo|kontakt",
    "ip|server|host|client|address|adresse|servidor|serveur",
    "card|credit|debit|visa|mastercard|amex|karte|carte|tarjeta",
    "phone|tel|call|mobile|cell|fax|telefon|handy|téléphone|portable|teléfono|móvil",
)
OTHER = "version|isbn|issn|doi|order|invoice|token|key|hash|id|license|licence|section|chapter|page|build|release|serial"
TOP_DOMAINS = "com|org|net|edu|gov|mil|int|info|biz|io|co|ai|app|dev|eu|uk|de|fr|es|it|nl|be|ch|at|pl|pt|se|no|dk|fi|ie|us|ca|mx|br|ar|au|nz|jp|cn|in|kr|ru|ua|tr|za"
ISSUERS = "4|5[1-5]|2[2-7]|3[4-9]|6[0245]"
COUNTRY_CODES = r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|2[1-69]\d|3[578]\d|42\d|5[09]\d|6[7-9]\d|8[05]\d|9[679]\d"

YES, NO, ABSTAIN = 1, 0, 2
#: Expected rate of votes for spans that are and are not personal data, and the weight of that belief.
PRIOR, TRUST = (0.9, 0.2), 0.2
#: Probability from which the classifier's spans are reported.
THRESHOLD = 0.9


def candidates(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row for each match of a pattern, with its position and what stands around it.

    Every text also gives one row without a match. ``row`` numbers the texts, since keys may
    repeat. Positions come from the lengths of what lies between matches.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    each = F.array(*(F.struct(F.lit(k).alias("pattern"), F.split(whole, p, -1).alias("gaps"), F.regexp_extract_all(whole, F.lit(p), F.lit(0)).alias("found")) for k, p in enumerate(CERTAIN + POSSIBLE)))
    rows = docs.select(key, text, F.monotonically_increasing_id().alias("row")).select(key, "row", F.explode(each).alias("e"))
    rows = rows.select(key, "row", "e.pattern", F.posexplode(F.arrays_zip(F.col("e.gaps").alias("gap"), F.col("e.found").alias("span"), F.slice("e.gaps", F.lit(2), F.size("e.gaps")).alias("next"))).alias("at", "m"))
    rows = rows.select(key, "row", "pattern", "at", F.length("m.gap").alias("gap"), "m.span", F.right("m.gap", F.lit(40)).alias("before"), F.left("m.next", F.lit(3)).alias("after"))
    rows = rows.where(F.col("span").isNotNull() | (F.col("pattern") == 0))
    so_far = Window.partitionBy("row", "pattern").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.coalesce(F.length("span"), F.lit(0))).over(so_far)
    return rows.select("*", (end - F.length("span")).alias("start"), end.alias("end")).drop("gap", "at")


def luhn(digits: Column) -> Column:
    """Whether the digits pass the check of card numbers."""
    back = F.reverse(digits)

    def share(i: Column) -> Column:
        x = F.substring(back, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(x > 9, x - 9).otherwise(x)

    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), share), F.lit(0), lambda a, b: a + b) % 10 == 0


def described(found: DataFrame) -> DataFrame:
    """Add each span's ``kind``, whether it is ``certain``, its votes and its features."""
    span, n = F.col("span"), F.col("n_digits")
    found = found.withColumn("digits", F.regexp_replace("span", "[^0-9]", "")).withColumn("n_digits", F.length("digits"))
    number = F.when(span.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), IP).when(n > 12, CARD).otherwise(PHONE)
    kind = F.when(F.col("pattern") < 4, F.col("pattern")).when(F.col("pattern") == 4, EMAIL).otherwise(number)
    small = F.forall(F.split(span, r"\."), lambda x: F.length(F.ltrim(x, F.lit("0"))).between(0, 2) | F.ltrim(x, F.lit("0")).rlike("^(1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"))
    sound = F.when(F.col("kind") == EMAIL, F.when(F.col("pattern") == EMAIL, True)).when(F.col("kind") == IP, small).when(F.col("kind") == CARD, n.between(16, 19) & F.when(n.between(16, 19), luhn(F.col("digits"))).otherwise(False)).otherwise(n.between(8, 15))
    found = found.withColumn("kind", kind).withColumn("sound", sound).withColumn("certain", F.coalesce("sound", F.lit(False)) & (F.col("pattern") < 4))

    by_kind = lambda values: reduce(lambda c, k: c.when(F.col("kind") == k, values[k]), range(1, 4), F.when(F.col("kind") == 0, values[0]))
    vote = lambda yes, no: F.when(no, NO).when(yes, YES).otherwise(ABSTAIN)
    near = lambda words: F.col("before").rlike(rf"(?i)(?<![\p{{L}}])(?:{words})[\p{{L}}]{{0,3}}[^\p{{L}}]{{0,4}}$")
    cue, against = by_kind([near(w) for w in CUES]), near(OTHER)
    last, first = F.right("before", F.lit(1)), F.left("after", F.lit(1))
    inside = last.rlike(r"[\p{L}0-9_/=#$\"'+]") | first.rlike(r"[\p{L}0-9_/=\"']")
    digits = F.col("digits")
    listed = by_kind([span.rlike(rf"(?i)[^a-z](?:{TOP_DOMAINS})$"), ~span.rlike(r"^(0|10|127|169|192|22[4-9]|2[3-5]\d)\."), digits.rlike(f"^(?:{ISSUERS})"), F.when(span.startswith("+"), digits.rlike(f"^(?:{COUNTRY_CODES})"))])
    groups = F.size(F.regexp_extract_all(span, F.lit("[0-9]+"), F.lit(0)))
    typical = by_kind([span.rlike("^[A-Za-z]"), F.col("after").rlike(r"^(?!\.?\d)"), (n == 16) & groups.isin(1, 4), groups.between(2, 5) & n.between(9, 13)])
    dull = digits.rlike(r"^(\d)\1*$") & (n > 0) & (F.col("kind") > IP)
    votes = {
        "form": vote(F.col("sound"), ~F.col("sound")),
        "words": vote(cue, against & ~cue),
        "lists": vote(listed, ~listed),
        "place": vote(~inside, inside),
        "layout": vote(typical, dull),
    }
    sort = lambda c: F.when(c == "", 0).when(c.rlike(r"\s"), 1).when(c.rlike(r"\p{L}"), 2).when(c.rlike("[0-9]"), 3).when(c.rlike("[.,;:!?)]"), 4).otherwise(5)
    features = [sort(last), sort(first), F.least(n, F.lit(25)), F.least(groups, F.lit(8)), F.when(cue, 2).when(against, 1).otherwise(0), listed.cast("int"), F.col("pattern")]
    return found.withColumns({"votes": F.array(*votes.values()), "features": F.array(*(F.coalesce(f, F.lit(-1)).cast("int") for f in features))})


def reliabilities(seen: list[tuple[tuple[int, ...], int]], rounds: int = 200) -> dict[tuple[int, ...], float]:
    """Probability of personal data for each pattern of votes, by expectation-maximisation.

    Each labeler has two unknown rates: how often it votes for spans that are personal data and
    for spans that are not. PRIOR says what labelers are for, as if it had been seen on TRUST
    times the spans. An abstention is no evidence.
    """
    total = sum(n for _, n in seen)
    chance = {v: (v.count(YES) + 1) / (v.count(YES) + v.count(NO) + 2) for v, _ in seen}
    for _ in range(rounds):
        like = {v: 0.0 for v, _ in seen}
        for side, sign in ((0, 1), (1, -1)):
            weight = {v: n * (chance[v] if side == 0 else 1 - chance[v]) for v, n in seen}
            share = (sum(weight.values()) + 1) / (total + 2)
            for v in like:
                like[v] += sign * log(share)
            for k in range(len(seen[0][0])):
                spoke = sum(w for v, w in weight.items() if v[k] != ABSTAIN)
                rate = (sum(w for v, w in weight.items() if v[k] == YES) + TRUST * total * PRIOR[side]) / (spoke + TRUST * total)
                for v in like:
                    like[v] += sign * (0 if v[k] == ABSTAIN else log(rate if v[k] == YES else 1 - rate))
        new = {v: 1 / (1 + exp(-max(-500.0, min(500.0, x)))) for v, x in like.items()}
        done, chance = max(abs(new[v] - chance[v]) for v in new) < 1e-9, new
        if done:
            break
    return chance


def table(values: dict[str, float]) -> Column:
    """A constant map for looking up model values."""
    return F.map_from_arrays(F.array(*map(F.lit, values)), F.array(*map(F.lit, values.values()))) if values else F.lit(None).cast("map<string,double>")


def classified(spans: DataFrame) -> DataFrame:
    """Add ``chance``, the classifier's probability that a span is personal data.

    The classifier adds up, for every feature of a span, how much more frequent its value is
    among spans that the labelers hold for personal data than among the others.
    """
    seen: dict[int, list] = {}
    for r in spans.groupBy("kind", "votes").count().collect():
        seen.setdefault(r["kind"], []).append((tuple(r["votes"]), r["count"]))
    believed = {f"{k} {','.join(map(str, v))}": p for k, patterns in seen.items() for v, p in reliabilities(sorted(patterns)).items()}
    name = F.concat_ws(" ", F.col("kind").cast("string"), F.array_join(F.col("votes").cast("array<string>"), ","))
    taught = spans.select("kind", "features", F.element_at(table(believed), name).alias("p"))
    counts = taught.select("kind", F.posexplode("features").alias("slot", "value"), "p").groupBy("kind", "slot", "value").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect()
    total = {k: [sum(r[side] for r in counts if (r["kind"], r["slot"]) == (k, 0)) for side in ("yes", "no")] for k in seen}
    weights = {f"{r['kind']} {r['slot']} {r['value']}": log((r["yes"] + 0.5) / (total[r["kind"]][0] + 1)) - log((r["no"] + 0.5) / (total[r["kind"]][1] + 1)) for r in counts}
    start = {str(k): log((yes + 0.5) / (no + 0.5)) for k, (yes, no) in total.items()}
    kind = F.col("kind").cast("string")
    named = F.transform("features", lambda value, slot: F.concat_ws(" ", kind, slot.cast("string"), value.cast("string")))
    score = F.aggregate(F.transform(named, lambda n: F.element_at(table(weights), n)), F.element_at(table(start), kind), lambda a, b: a + b)
    return spans.withColumn("chance", 1 / (1 + F.exp(-score)))


def find(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and ``found`` for every row: personal data in its text.

    ``found`` is an array of (kind, start, end, certain), sorted by kind (a position in KINDS) and
    start; positions count code points and the end is exclusive. Certain spans may overlap
    spans of other kinds; the others overlap nothing. A null or empty text has none, repeated
    rows are searched one by one, and an empty table gives no rows. Texts may have any length.
    """
    rows = materialize(described(candidates(docs.select(key, text), key, text)))
    spans = classified(rows.where(F.col("span").isNotNull() & (F.col("certain") | (F.col("kind") == EMAIL) | F.col("n_digits").between(7, 19))))
    # Certain spans come first, then what neither overlaps them nor an earlier possible span.
    spans = spans.where(F.col("certain") | (F.col("chance") >= THRESHOLD)).select(key, "row", "kind", "start", "end", "certain")
    sure_end, sure_start = F.when(F.col("certain"), F.col("end")), F.when(F.col("certain"), F.col("start"))
    up = Window.partitionBy("row").orderBy("start", F.desc("certain")).rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("certain")).rowsBetween(Window.unboundedPreceding, 0)
    spans = spans.withColumns({"reached": F.max(sure_end).over(up), "ahead": F.min(sure_start).over(down)})
    free = (F.coalesce("reached", F.lit(0)) <= F.col("start")) & (F.coalesce("ahead", F.col("end")) >= F.col("end"))
    spans = spans.where(F.col("certain") | free)
    before = Window.partitionBy("row").orderBy("start", F.desc("end"), "kind").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("taken", F.max("end").over(before)).where(F.col("certain") | (F.coalesce("taken", F.lit(0)) <= F.col("start")))
    span = F.struct("kind", "start", "end", "certain")
    every = rows.where(F.col("span").isNull()).select(key, "row", F.lit(None).cast(spans.select(span.alias("s")).schema["s"].dataType).alias("s"))
    return spans.select(key, "row", span.alias("s")).union(every).groupBy("row").agg(F.first(key).alias(key), F.sort_array(F.collect_list("s")).alias("found")).drop("row")
