"""Personal data in texts, found and voted on in Spark SQL alone.

Emails, IP addresses, payment cards and phone numbers in international form
match by rule and always count. Other numbers, plain or in groups, and long mixed codes are
candidates: labelers for their shape, for words nearby (a gazetteer of field
names) and for their setting each vote for, against or not at all. Expectation
maximisation over the counts of vote patterns estimates how reliable each
labeler is, without any labelled text. The patterns' posteriors then train the
final classifier, a logistic model on shape, context and length of the span.

Only counts of patterns, of which there are at most a few hundred, reach the
driver. Positions count code points from 0; ends are exclusive.

Rules for odd rows: a null text counts as empty; every row gives one row,
repeated or not, whatever its doc_id; other columns are passed through.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmill.sources.tables import read_table

# Kinds in their listed order. Possessive quantifiers and the check that a match
# starts at the start of its run, or where the last match ended, only save time.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Texts without these characters can't hold a match.
NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}
CANDIDATES = {
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{16,}+",
    "number": r"(?<![A-Za-z0-9+-])(?<![0-9][.,])\(?[0-9]{3,}+(?:(?:[)\x20/-]{1,2}|\.)[0-9]{2,}+){0,4}(?![0-9A-Za-z])",
}
# Names of fields that hold personal data or credentials.
FIELD_NAMES = (
    "account", "api", "call", "cell", "contact", "credential", "fax", "iban", "id", "insurance", "key", "licence",
    "license", "mobile", "passport", "password", "passwd", "phone", "pin", "secret", "social", "ssn", "tax", "tel",
    "telephone", "token", "user",
)
# Words before numbers that are not personal.
COUNT_NAMES = ("page", "pages", "version", "volume", "issue", "isbn", "year", "years", "chapter", "figure", "table", "line")
CONTEXT = 30
BLOCK = 256
LABELERS = ("shape", "field", "setting")


def _sql(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _matches(pattern: str, needed: str) -> str:
    """SQL for all matches of a pattern: start, end, text ``m``, the text ``before``
    and the character ``after``.

    Positions add up over blocks of matches, so that a text with very many of them
    doesn't copy its whole list for each.
    """
    gaps, found = f"split(body, {_sql(pattern)}, -1)", f"regexp_extract_all(body, {_sql(pattern)}, 0)"
    empty = "cast(array() as array<struct<start:int,end:int,m:string,before:string,after:string>>)"
    one = f"""named_struct(
        'upto', a.upto + length(x.gap) + length(x.m), 'last', right(concat(right(concat(a.last, x.gap), {CONTEXT}), x.m), {CONTEXT}),
        'found', concat(a.found, array(named_struct(
          'start', a.upto + length(x.gap), 'end', a.upto + length(x.gap) + length(x.m), 'm', x.m,
          'before', right(concat(a.last, x.gap), {CONTEXT}), 'after', x.after))))"""
    return f"""if(contains(body, {_sql(needed)}) and has_digit_or_at,
      transform(
        array(filter(
          zip_with(zip_with({gaps}, {found}, (gap, m) -> named_struct('gap', gap, 'm', m)), slice({gaps}, 2, length(body) + 1),
                   (x, rest) -> named_struct('gap', x.gap, 'm', x.m, 'after', left(rest, 1))),
          x -> x.m is not null)),
        parts -> aggregate(
          sequence(0, size(parts) div {BLOCK}),
          named_struct('upto', 0, 'last', '', 'found', {empty}),
          (b, k) -> transform(
            array(aggregate(slice(parts, k * {BLOCK} + 1, {BLOCK}), named_struct('upto', b.upto, 'last', b.last, 'found', {empty}), (a, x) -> {one})),
            c -> named_struct('upto', c.upto, 'last', c.last, 'found', concat(b.found, c.found)))[0],
          b -> b.found))[0],
      {empty})"""


_DIGITS = "regexp_replace(s.m, '[^0-9]', '')"
_LUHN = f"""aggregate(sequence(1, length({_DIGITS})), 0, (a, i) -> a + if(i % 2 = 1,
    cast(substr(reverse({_DIGITS}), i, 1) as int),
    2 * cast(substr(reverse({_DIGITS}), i, 1) as int) - if(substr(reverse({_DIGITS}), i, 1) > '4', 9, 0))) % 10 = 0"""
_VALID = {
    "email": "true",
    "ip": "forall(split(s.m, '[.]'), x -> length(ltrim('0', x)) <= 3 and cast(concat('0', right(ltrim('0', x), 3)) as int) <= 255)",
    "card": f"length({_DIGITS}) between 12 and 19 and {_LUHN}",
    "phone": f"length({_DIGITS}) between 9 and 15",
}


def _base_spans(docs: DataFrame) -> DataFrame:
    """Add ``base``: spans found by rule, by start and then by kind."""
    body = docs.withColumn("body", F.coalesce(F.col("text").cast("string"), F.lit(""))).withColumn(
        "has_digit_or_at", F.col("body").rlike("[0-9@]")
    )
    for kind, pattern in BASE_PATTERNS.items():
        body = body.withColumn(f"found_{kind}", F.expr(_matches(pattern, NEEDED[kind])))
    parts = [
        f"transform(filter(found_{kind}, s -> {_VALID[kind]}), s -> named_struct('start', s.start, 'rank', {rank}, 'end', s.end, 'kind', '{kind}'))"
        for rank, kind in enumerate(BASE_PATTERNS)
    ]
    return body.withColumn("base", F.expr(f"array_sort(concat({', '.join(parts)}))"))


def _candidates(docs: DataFrame) -> DataFrame:
    """Add ``candidates``: further spans with each labeler's vote (1, -1 or 0)."""
    out = _base_spans(docs)
    for kind, pattern in CANDIDATES.items():
        out = out.withColumn(f"maybe_{kind}", F.expr(_matches(pattern, "")))
    fields, counts = "|".join(FIELD_NAMES), "|".join(COUNT_NAMES)
    near = _sql(rf"(?i)(?<![a-z])({fields})(?![a-z])")
    far = _sql(rf"(?i)(?<![a-z])({counts})[\x20.:]*$")
    shape = {
        "secret": "if(s.m rlike '^([0-9a-f]{32,}|[0-9A-F]{32,})$' or (s.m rlike '[a-z]' and s.m rlike '[A-Z]' and length(s.m) >= 20), 1, if(s.m rlike '[_-]', -1, 0))",
        # Years, dates, decimals, numbers with thousands marked by dots and short plain numbers are seldom personal.
        "number": f"""if({_DIGITS} rlike '^(19|20)[0-9]{{2}}(19|20)?[0-9]{{2,4}}$'
            or s.m rlike '^([0-9]{{3,6}}|[0-9]+[.][0-9]{{2,3}}|[0-9]{{3}}([.][0-9]{{3}})+)$', -1, if(length({_DIGITS}) between 9 and 15, 1, 0))""",
    }
    parts = [
        f"""transform(
          filter(maybe_{kind}, s -> not exists(base, b -> b.start < s.end and s.start < b.end)),
          s -> named_struct('start', s.start, 'rank', {rank}, 'end', s.end, 'kind', '{kind}',
            'shape', {shape[kind]},
            'field', if(s.before rlike {near}, 1,
                     if(s.before rlike {far}, -1, 0)),
            'setting', if(right(s.before, 4) rlike {_sql('[=:][^a-z]*$')}, 1,
                       if(s.after rlike '[%,;)]', -1, 0)),
            'long', cast(s.end - s.start >= 24 as int)))"""
        for rank, kind in enumerate(CANDIDATES, len(BASE_PATTERNS))
    ]
    return out.withColumn("candidates", F.expr(f"concat({', '.join(parts)})"))


def estimate_reliabilities(patterns: dict[tuple[int, ...], int], rounds: int = 200):
    """Expectation maximisation over vote patterns and their counts.

    Votes are taken as independent given the truth. Returns each pattern's
    posterior and, per labeler, how often it votes 1, -1 and 0 for true and for
    false spans.
    """
    width = len(next(iter(patterns), ()))
    posterior = {votes: min(0.95, max(0.05, 0.5 + 0.3 * sum(votes))) for votes in patterns}
    tables: list[dict] = []
    for _ in range(rounds):
        true = sum(n * posterior[votes] for votes, n in patterns.items())
        total = sum(patterns.values())
        prior = (true + 1) / (total + 2)
        tables = []
        for k in range(width):
            rates = {}
            for vote in (-1, 0, 1):
                hit = [(n * posterior[v], n * (1 - posterior[v])) for v, n in patterns.items() if v[k] == vote]
                # A labeler is held to be right more often than not when it votes.
                good, bad = (1, 0.5) if vote == 1 else (0.5, 1) if vote == -1 else (1, 1)
                rates[vote] = (
                    (sum(a for a, _ in hit) + good) / (true + 2.5), (sum(b for _, b in hit) + bad) / (total - true + 2.5)
                )
            tables.append(rates)
        before = dict(posterior)
        for votes in patterns:
            odds = math.log(prior / (1 - prior)) + sum(math.log(t[v][0] / t[v][1]) for t, v in zip(tables, votes, strict=True))
            posterior[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
        if max((abs(before[v] - posterior[v]) for v in patterns), default=0) < 1e-6:
            break
    return posterior, tables


def train_span_classifier(examples: list[tuple[tuple[float, ...], float, int]], steps: int = 500) -> list[float]:
    """Logistic regression on soft labels: (features, probability, count) each."""
    weights = [0.0] * (len(examples[0][0]) + 1) if examples else [0.0]
    total = sum(n for *_, n in examples) or 1
    for _ in range(steps):
        slope = [0.01 * w for w in weights]
        for features, target, n in examples:
            x = (1.0, *features)
            error = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x, strict=True)))) - target
            slope = [g + n / total * error * v for g, v in zip(slope, x, strict=True)]
        weights = [w - g for w, g in zip(weights, slope, strict=True)]
    return weights


def fit_classifier(docs: DataFrame) -> list[float]:
    """Weights of the span classifier, trained on all candidate spans of ``docs``."""
    rows = (
        _candidates(docs.select("text")).select(F.explode("candidates").alias("c"))
        .groupBy(*(F.col(f"c.{name}").alias(name) for name in (*LABELERS, "long"))).count().collect()
    )
    patterns: dict[tuple[int, ...], int] = {}
    for row in rows:
        votes = tuple(row[name] for name in LABELERS)
        patterns[votes] = patterns.get(votes, 0) + row["count"]
    posterior, _ = estimate_reliabilities(patterns)
    return train_span_classifier(
        sorted(((*map(float, row[:3]), float(row["long"])), posterior[tuple(row[:3])], row["count"]) for row in rows)
    )


def _find(docs: DataFrame) -> DataFrame:
    """Rows of ``row`` (all columns of ``docs``), ``text``, ``base_spans`` and ``spans``."""
    weights = fit_classifier(docs)
    terms = " + ".join([f"{weights[0]!r}D", *(f"{w!r}D * s.{n}" for w, n in zip(weights[1:], (*LABELERS, "long"), strict=False))])
    plain = "s -> named_struct('start', s.start, 'rank', s.rank, 'end', s.end, 'kind', s.kind)"
    return _candidates(docs.select(F.struct(*docs.columns).alias("row"), "text")).select(
        "row", "text", F.col("base").alias("base_spans"),
        F.expr(f"array_sort(concat(base, transform(filter(candidates, s -> {terms} > 0), {plain})))").alias("spans"),
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``base_spans`` (found by rule) and ``spans`` (these and the classifier's),
    in place of columns with these names."""
    others = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("base_spans", "spans")]
    return _find(docs).select(*others, "base_spans", "spans")


def _listed(column: str) -> str:
    return f"array_join(transform({column}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts by kind and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [F.expr(f"cast(size(filter(base_spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in BASE_PATTERNS]
    return found.select(
        "doc_id", *counts, F.expr(f"sha2({_listed('base_spans')}, 256)").alias("base_sha256"), F.expr(_listed("spans")).alias("spans")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with every span replaced by its kind in angle brackets."""
    masked = F.expr(
        """if(size(spans) = 0, text, aggregate(spans, named_struct('upto', 0, 'out', ''),
          (a, s) -> named_struct('upto', greatest(a.upto, s.end),
            'out', if(s.start < a.upto, a.out, concat(a.out, substr(text, a.upto + 1, s.start - a.upto), '<', s.kind, '>'))),
          a -> concat(a.out, substr(text, a.upto + 1))))"""
    )
    found = _find(docs).withColumn("text", masked)
    return found.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
