"""License scans: ordered signature rules with keyword gates and containment suppression.

Everything runs as Spark expressions in one pass over the texts, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of letters, digits and non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

# Phrases whose every place is reported, with their labels.
PHRASES = {
    "cc-by": ("cc", "by"),
    "gpl": ("general", "public", "license"),
    "reserved": ("all", "rights", "reserved"),
}

# License names: label, pattern of the name, keywords of which it has at least one.
NAMES = [
    ("afl", r"academic free", "academic"),
    ("agpl", r"(gnu )?affero general public|agpl", "affero|agpl"),
    ("apache", r"apache( software)?", "apache"),
    ("apsl", r"apple public source", "apple"),
    ("artistic", r"(the )?artistic|perl artistic", "artistic"),
    ("blueoak", r"blue oak model", "blue oak"),
    ("bsd", r"((new|modified|simplified|revised|original) )?(([0-4]|two|three|four)-clause )?bsd", "bsd"),
    ("bsl", r"boost software", "boost"),
    ("busl", r"business source", "business"),
    ("cc0", r"(creative commons zero|cc0|cc zero)", "zero|cc0"),
    ("cddl", r"(common development and distribution|cddl)", "development and distribution|cddl"),
    ("cecill", r"cecill", "cecill"),
    ("cpl", r"common public", "common"),
    ("ecl", r"educational community", "educational"),
    ("epl", r"(eclipse public|epl)", "eclipse|epl"),
    ("eupl", r"(european union public|eupl)", "european|eupl"),
    ("fdl", r"(gnu )?(free documentation|gfdl)", "free documentation|gfdl"),
    ("gpl", r"(gnu )?(general public|gpl)", "general public|gpl"),
    ("isc", r"(isc|internet systems consortium)", "isc|internet systems"),
    ("json", r"json", "json"),
    ("lgpl", r"(gnu )?((lesser|library) general public|lgpl)", "lesser|library|lgpl"),
    ("lppl", r"latex project public", "latex"),
    ("mit", r"(mit|expat|x11)", "mit|expat|x11"),
    ("mpl", r"(mozilla public|mpl)", "mozilla|mpl"),
    ("ms-pl", r"microsoft public", "microsoft"),
    ("ms-rl", r"microsoft reciprocal", "microsoft"),
    ("ncsa", r"(university of illinois/)?ncsa( open source)?", "ncsa"),
    ("odbl", r"open (data commons open )?database", "database"),
    ("ofl", r"(sil )?open font", "font"),
    ("osl", r"open software", "open software"),
    ("php", r"php", "php"),
    ("postgresql", r"postgresql", "postgresql"),
    ("psf", r"(python software foundation|psf)", "python|psf"),
    ("ruby", r"ruby", "ruby"),
    ("sspl", r"server side public", "server side"),
    ("unlicense", r"(the )?un", "unlicense"),
    ("upl", r"universal permissive", "universal"),
    ("vim", r"vim", "vim"),
    ("w3c", r"w3c( software( notice and)?)?", "w3c"),
    ("wtfpl", r"(do what the fuck you want to public|wtfpl)", "want to public|wtfpl"),
    ("zlib", r"zlib(/libpng)?", "zlib"),
    ("zpl", r"zope public", "zope"),
]

# What precedes "under" and the name of a license.
_OFFERED = "licensed|released|distributed|available|published|covered"

# Ways to name a license: pattern around the name, keyword, priority, confidence.
FORMS = [
    (r"spdx-license-identifier: ?(%s)[-0-9.a-z]*", "spdx", 1, 0.99),
    (rf"({_OFFERED}) under (the )?(terms of )?(the )?"
     r"(%s)([ -]licen[cs]e)?(,? (version|v\.?) ?[0-9.]*[0-9])?", "under", 1, 0.95),
    (r"subject to (the )?(terms of )?(the )?(%s)[ -]licen[cs]e", "subject to", 1, 0.9),
    (r"(dual|multi)-licensed.{0,40}(%s)", "-licensed", 2, 0.8),
    (r"(%s)[ -]?licen[cs]e(,? (version|v\.?) ?[0-9.]*[0-9])?", "licen", 2, 0.75),
    (r"(opensource|spdx)\.org/licenses/(%s)[-0-9.a-z]*", ".org/licenses/", 2, 0.9),
]

# Single signatures: label, pattern, keywords, priority, confidence.
NOTICES = [
    (f"cc-{kind}", rf"(cc|creative commons( attribution)?)[ -]{kind}( licen[cs]e)?( ?[1-4]\.0)?", f"{kind}", 1, 0.95)
    for kind in ("by-nc-nd", "by-nc-sa", "by-nc", "by-nd", "by-sa", "by")
] + [
    ("cc", r"creative ?commons(\.org/licenses/[a-z-]+/[1-4]\.0)?", "creative", 3, 0.6),
    ("public-domain", r"(dedicated to|released into|in) the public domain", "public domain", 2, 0.8),
    ("mit", r"permission is hereby granted, free of charge, to any person", "hereby granted", 1, 0.95),
    ("isc", r"permission to use, copy, modify, and(/or)? distribute this software", "permission to use", 1, 0.9),
    ("bsd", r"redistribution and use in source and binary forms", "redistribution", 1, 0.95),
    ("zlib", r"this software is provided 'as-is', without any express or implied", "as-is", 1, 0.9),
    ("copyright", r"(copyright|\(c\)|©) ?(\(c\)|©)? ?(19|20)[0-9][0-9]", "20", 3, 0.5),
    ("copyright", r"copyright (holder|notice|owner)s?", "copyright", 3, 0.4),
    ("proprietary", r"(proprietary and confidential|unauthori[sz]ed copying)", "proprietary|unauthori", 2, 0.8),
    ("patent", r"patent (grant|licen[cs]e|rights)", "patent", 3, 0.4),
    ("no-warranty", r"without (any )?warrant(y|ies)( of any kind)?", "warrant", 3, 0.3),
]

# Every rule and phrase needs one of these; a text without them is not searched.
_GATE = (rf"(?i)licen[cs]|copyright|\(c\)|©|commons|public domain|warrant|patent|proprietary|hereby|"
         rf"spdx|redistribution|permission|unauthori|cc{_GAP}|rights{_GAP}|"
         rf"'as-is'|(?:{_OFFERED}) under ")


def signature_rules() -> list[tuple[str, str, str, str, int, float]]:
    """Every rule as (label, regular expression, form's keyword, name's keywords, priority, confidence)."""
    rules = [(label, pattern, "", keys, priority, confidence)
             for label, pattern, keys, priority, confidence in NOTICES]
    for form, key, priority, confidence in FORMS:
        rules += [(label, form.replace("%s", name), key, keys, priority, confidence) for label, name, keys in NAMES]
    return [(label, f"(?i)(?<![a-z0-9])({pattern})", *rest) for label, pattern, *rest in rules]


# Matches of a rule that are gathered at once.
_BLOCK = 128


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _hits(text: Column, rule: Column) -> Column:
    """Every match of a rule in ``text`` as (start, -end, priority, label, confidence)."""
    matches = F.struct(F.regexp_extract_all(text, rule["pattern"], F.lit(0)).alias("found"),
                       F.split(text, rule["pattern"], F.lit(-1)).alias("pieces"))
    hit_type = "array<struct<start:int,neg_end:int,priority:int,label:string,confidence:double>>"

    def step(acc: Column, pair: Column) -> Column:
        first = acc["at"] + F.length(pair["piece"])
        last = first + F.length(pair["match"])
        hit = F.struct(first.alias("start"), (-last).alias("neg_end"), rule["priority"].alias("priority"),
                       rule["label"].alias("label"), rule["confidence"].alias("confidence"))
        return F.struct(last.alias("at"), F.concat(acc["hits"], F.array(hit)).alias("hits"))

    # Each step copies the hits before it, so they are gathered in blocks and the
    # blocks are joined at the end.
    def block(m: Column, acc: Column, at: Column) -> Column:
        start = F.struct(acc["at"].alias("at"), F.array().cast(hit_type).alias("hits"))
        found = F.slice(m["found"], at, F.lit(_BLOCK))
        pairs = F.zip_with(F.slice(m["pieces"], at, F.size(found)), found, lambda p, f: F.struct(p.alias("piece"), f.alias("match")))
        return _once(F.aggregate(pairs, start, step), lambda done: F.struct(
            done["at"].alias("at"), F.concat(acc["blocks"], F.array(done["hits"])).alias("blocks")))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{hit_type}>").alias("blocks"))
    starts = lambda m: F.when(F.size(m["found"]) > 0, F.sequence(F.lit(1), F.size(m["found"]), F.lit(_BLOCK))).otherwise(
        F.array().cast("array<int>"))
    return _once(matches, lambda m: F.aggregate(
        starts(m), first, lambda acc, at: block(m, acc, at), lambda acc: F.flatten(acc["blocks"])))


def _signatures(text: Column) -> Column:
    """Labels and score of the detections that no other one of equal or better priority contains."""
    rules = F.array(*[
        F.struct(F.lit(label).alias("label"), F.lit(pattern).alias("pattern"), F.lit(form).alias("form"),
                 F.lit(keys.split("|")).alias("keys"), F.lit(priority).alias("priority"),
                 F.lit(confidence).alias("confidence"))
        for label, pattern, form, keys, priority, confidence in signature_rules()])
    gated = _once(F.lower(text), lambda lower: F.filter(
        rules, lambda r: lower.contains(r["form"]) & F.exists(r["keys"], lambda k: lower.contains(k))))
    hits = F.array_sort(F.flatten(F.transform(gated, lambda r: _hits(text, r))))
    start = F.struct(F.lit(0).alias("end1"), F.lit(0).alias("end2"), F.lit(0).alias("end3"),
                     F.array().cast("array<string>").alias("labels"), F.lit(1.0).alias("doubt"))

    def step(acc: Column, hit: Column) -> Column:
        # Sorted by start, then longest first: a detection lies inside an earlier
        # one exactly if it ends no later than the furthest end seen so far.
        end = -hit["neg_end"]
        kept = ~((acc["end1"] >= end) | ((hit["priority"] >= 2) & (acc["end2"] >= end))
                 | ((hit["priority"] >= 3) & (acc["end3"] >= end)))

        def furthest(level: int) -> Column:
            old = acc[f"end{level}"]
            return F.when(kept & (hit["priority"] == level), F.greatest(old, end)).otherwise(old)

        return F.struct(
            furthest(1).alias("end1"), furthest(2).alias("end2"), furthest(3).alias("end3"),
            F.when(kept, F.array_union(acc["labels"], F.array(hit["label"]))).otherwise(acc["labels"]).alias("labels"),
            F.when(kept, F.least(acc["doubt"], 1 - hit["confidence"])).otherwise(acc["doubt"]).alias("doubt"))

    return F.aggregate(hits, start, step, lambda acc: F.struct(acc["labels"].alias("labels"),
                                                               (1 - acc["doubt"]).alias("score")))


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds license findings to every row of ``docs``.

    New columns: ``n_words``; ``places`` (per phrase of ``PHRASES``: number of
    places, first and last start in words); ``signatures`` (labels and score of
    the signature rules). A null text counts as empty: no words, no places, no
    labels. Other columns pass through; a column of a new column's name is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    gate = body.rlike(_GATE)
    n_words = F.regexp_count(body, F.lit(_WORD + "+"))

    def place(label: str, words: tuple[str, ...]) -> Column:
        pattern = f"(?i)(?<!{_WORD})" + f"{_GAP}+".join(words) + f"(?!{_WORD})"
        pieces = F.split(body, pattern, -1)
        count = lambda piece: F.regexp_count(piece, F.lit(_WORD + "+"))
        n = F.size(pieces) - 1
        return F.when(n > 0, F.struct(
            F.lit(label).alias("label"), n.cast("long").alias("n"),
            count(F.element_at(pieces, 1)).cast("long").alias("first"),
            (F.regexp_count(body, F.lit(_WORD + "+")) - count(F.element_at(pieces, -1)) - len(words))
            .cast("long").alias("last")))

    places = F.filter(F.array(*[place(*x) for x in PHRASES.items()]), lambda p: p.isNotNull())
    return (docs.withColumns({
        "n_words": n_words.cast("long"),
        "places": F.when(gate, places),
        "signatures": F.when(gate, _signatures(body))}))


def license_labels(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: phrase places and all license labels.

    ``first_word`` and ``last_word`` are null where no phrase occurs; label lists
    are then empty strings. ``score`` is the best confidence of what was found.
    """
    found = scan_licenses(docs.select("doc_id", "text"))
    none = F.array().cast("array<string>")
    base = F.coalesce(F.transform("places", lambda p: p["label"]), none)
    own = F.coalesce(F.col("signatures.labels"), none)
    return found.select(
        "doc_id", "n_words",
        F.coalesce(F.aggregate("places", F.lit(0).cast("long"), lambda a, p: a + p["n"]), F.lit(0)).alias("n_base"),
        F.array_min(F.transform("places", lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform("places", lambda p: p["last"])).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, own)), ",").alias("labels"),
        F.greatest(F.coalesce("signatures.score", F.lit(0.0)),
                   F.when(F.size(base) > 0, 0.9).otherwise(0.0)).alias("score"))
