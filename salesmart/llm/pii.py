"""Personal data in texts: generators propose many overlapping spans, boosted trees choose among them.

Four base patterns (email, ip, card and phone) always count. Beside them looser generators propose what the
patterns miss, such as a card number with a mistyped digit, a phone number without country code or an address
written with "at" and "dot". Boosted trees judge each proposal by its format and the words before it, and a threshold
for each kind, set for precision on examples kept aside, selects those that are reported or redacted.
"""

from __future__ import annotations

import functools
import random
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from salesmart.llm.words import in_small_batches

KINDS = ("email", "ip", "card", "phone")

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number can't start within a run of digits unless it could start where the run does, so only starts of runs are tried.
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Proposals by kind. The lengths of their parts are bounded, so that no text takes long.
LOOSE = {
    "email": re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?(?:@|[(\[] ?(?i:at) ?[)\]]) ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[(\[] ?(?i:dot) ?[)\]]) ?[A-Za-z0-9-]{1,63}){0,4}"),
    "ip": re.compile(r"(?<![0-9.])[0-9]{1,3}(?: ?[.,] ?[0-9]{1,3}){3}(?![0-9])"),
    "card": re.compile(r"(?<![0-9])[0-9](?:[ .-]?[0-9]){11,18}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9A-Za-z])(?:00 ?[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ ./-]{1,2}[0-9]{2,5}){1,4}(?![0-9A-Za-z])"),
}

#: Words that tell what a number or address after them is, in the four languages of the texts.
HINTS = {
    "email": "mail email e-mail contact kontakt correo courriel write schreib",
    "ip": "ip host server address adresse dirección client login",
    "card": "card visa mastercard credit payment karte kreditkarte carte tarjeta pago",
    "phone": "phone tel telephone telefon téléphone teléfono call mobile fax anruf llame appelez",
    "none": "order invoice isbn version article item page date ticket id rechnung bestellung commande pedido factura seite v no nr number",
}
HINT_OF = {word: k for k, words in enumerate(HINTS.values(), 1) for word in words.split()}
WORD = re.compile(r"[\w-]+")
AT = re.compile(r"@|[(\[] ?(?i:at) ?[)\]]")
DATE = re.compile(r"(?:19|20)[0-9]{2}[-./ ](?:0?[1-9]|1[0-2])[-./ ][0-3]?[0-9](?![0-9])|(?<![0-9])[0-3]?[0-9][-./ ][0-3]?[0-9][-./ ](?:19|20)[0-9]{2}")

SPANS = T.ArrayType(T.StructType([T.StructField(n, t) for n, t in (("start", T.LongType()), ("end", T.LongType()), ("kind", T.StringType()), ("is_base", T.BooleanType()))]))


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def digits_in(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of what the base patterns find; each kind's matches don't overlap and failing ones are dropped."""
    out, last, at = [], 0, text.find("@")
    while at >= 0:
        local = at - last - len(text[last:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if local else None
        if domain:
            out.append((at - local, domain.end(), "email"))
        last = domain.end() if domain else at + 1
        at = text.find("@", last)
    out += [(*m.span(), "ip") for m in IP.finditer(text) if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups())]
    for m in CARD.finditer(text):
        if 12 <= m.end() - m.start() and 12 <= len(digits := digits_in(m[0])) <= 19 and passes_luhn(digits):
            out.append((*m.span(), "card"))
    out += [(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= len(digits_in(m[0])) <= 15]
    return out


def proposals(text: str) -> list[tuple[int, int, str]]:
    return [(*m.span(), kind) for kind, pattern in LOOSE.items() if kind != "email" or AT.search(text) for m in pattern.finditer(text)]


def features(text: str, start: int, end: int, kind: str) -> list[int]:
    """Format and context of a proposal as small numbers."""
    span, digits = text[start:end], digits_in(text[start:end])
    groups = [len(g) for g in re.findall("[0-9]+", span)] or [0]
    before = WORD.findall(text[max(0, start - 40) : start].lower())[-3:]
    hints = {HINT_OF.get(word, 0) for word in before}
    parts = [int(g) for g in re.findall("[0-9]{1,9}", span)] or [0]
    return [
        KINDS.index(kind), end - start, len(digits), len(groups), max(groups), min(groups), len(set(digits)), passes_luhn(digits or "1"),
        max(parts) <= 255, "@" in span, "(" in span or "[" in span, span.count("."), span.count("-"), span.count(" "), span.count("/") + span.count(","),
        digits[:2] in ("19", "20"), span.startswith("00") or text[max(0, start - 1) : start] == "+", KINDS.index(kind) + 1 in hints, 5 in hints,
        text[end : end + 1].isalnum(), text[max(0, start - 1) : start].isalnum(),
        len(re.split(r"[.\])] ?", span)[-1]) if kind == "email" else 0,
        bool(DATE.search(span)), groups[0], groups[-1], text[end : end + 1] in (":", ","), text[max(0, start - 1) : start] in (".", ",", ":", "-", "/"),
    ]


def training_examples(count: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, truth and kind of ``count`` invented examples: every value here is made up at random."""
    draw = random.Random(seed)
    number = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    word = lambda: "".join(draw.choice("abcdefghilmnoprstuvz") for _ in range(draw.randint(2, 9)))
    grouped = lambda sizes, mark: mark.join(number(n) for n in sizes)
    year = lambda: str(draw.randint(1900, 2099))
    up_to = lambda n: f"{draw.randint(1, n):02}"
    date = lambda: draw.choice([f"{year()}-{up_to(12)}-{up_to(28)}", f"{up_to(28)}.{up_to(12)}.{year()}", f"{up_to(12)}/{up_to(28)}/{year()}", f"{year()}/{up_to(12)}/{up_to(28)}"])
    time = lambda: f"{up_to(23)}:{up_to(59)}" + draw.choice(["", f":{up_to(59)}", f":{up_to(59)}.{number(3)}"])
    decimal = lambda: f"{draw.choice(['', '-'])}{draw.randint(0, 999)}.{number(draw.randint(2, 18))}"
    amount = lambda: draw.choice([f"{draw.randint(1, 999)},{number(3)},{number(3)}.{number(2)}", f"{draw.randint(1, 999)}.{number(3)}.{number(3)},{number(2)}", f"{draw.randint(1, 999)} {number(3)} {number(3)}"])
    numbered = lambda: f"{draw.choice(HINTS['none'].split())}{draw.choice([' ', ': ', ' #'])}{draw.choice([number(draw.randint(12, 19)), f'{year()}-{number(draw.randint(3, 8))}', grouped([4] * 4, '-')])}"
    true = {
        "email": lambda: draw.choice([f"{word()} (at) {word()} (dot) com", f"{word()}.{word()}[at]{word()}.org", f"{word()}@{word()} . net", f"{word()}{number(2)} @ {word()}.de", f"{word()} (AT) {word()} (DOT) com"]),
        "ip": lambda: draw.choice([" . ", ", ", " ."]).join(str(draw.randint(1, 255)) for _ in range(4)),
        "card": lambda: draw.choice([number(16), grouped([4] * 4, " "), grouped([4] * 4, "-"), grouped([4] * 4, "."), grouped([4, 6, 5], " ")]),  # most have a wrong check digit
        "phone": lambda: draw.choice([f"({number(3)}) {number(3)}-{number(4)}", grouped([3, 3, 4], draw.choice(" .-")), f"00{number(2)} {grouped([3, 3, 3], ' ')}", f"0{number(3)}/{number(5)}", "0" + grouped([1, 2, 2, 2, 2], " ")]),
    }
    false = {
        "email": lambda: draw.choice([f"{word()} @ {word()}", f"{word()}@{word()}", f"{word()} (at) {word()}"]),
        "ip": lambda: draw.choice([", ".join(number(3) for _ in range(4)), ", ".join(str(draw.randint(1, 20)) for _ in range(4)), ".".join(str(draw.randint(256, 999)) for _ in range(4))]),
        "card": lambda: draw.choice([number(draw.randint(12, 19)), f"{year()}{number(10)}", f"978-{number(1)}-{number(4)}-{number(4)}-{number(1)}", grouped([2] * 7, " "), " ".join(year() for _ in range(4)), decimal(), numbered()]),
        "phone": lambda: draw.choice([date(), date(), f"{date()} {time()}", f"{date()} {time()}", decimal(), f"{decimal()}, {decimal()}", amount(), numbered(), f"{year()}-{year()}", f"{number(2)} {number(2)}", f"{number(3)} {number(3)}", f"{number(2)}.{number(2)}", f"{number(5)}-{number(4)}"]),
    }
    x, y, kinds = [], [], []
    while len(x) < count:
        kind, is_true = draw.choice(KINDS), draw.random() < 0.5
        span = (true if is_true else false)[kind]()
        told = is_true and span.isdigit()  # digits alone are a card number only where a word says so
        hint = draw.choice(HINTS[kind if is_true else "none"].split()) if told or draw.random() < 0.4 else word()
        before = f"{word()} {word()} {hint}{draw.choice([' ', ': ', ' '])}"
        for start, end, found in proposals(f"{before}{span} {word()} {word()}."):
            whole = found == kind and start <= len(before) + 3 and end >= len(before) + len(span) - 3
            if whole or not is_true:  # whatever is proposed within a counter-example is wrong
                x.append(features(f"{before}{span} {word()}", start, end, found))
                y.append(is_true)
                kinds.append(KINDS.index(found))
    return np.array(x, int), np.array(y, float), np.array(kinds)


@functools.cache
def selector(precision: float = 0.98) -> tuple[BoostedTrees, np.ndarray]:
    """The trees, and for each kind the lowest threshold with that precision on examples they weren't fitted on."""
    x, y, _ = training_examples(4000, seed=1)
    trees = fit_boosted_trees(x, y)
    x, y, kinds = training_examples(4000, seed=2)
    p, thresholds = trees.probability(x), []
    for k in range(len(KINDS)):
        order = np.argsort(-p[kinds == k], kind="stable")
        scores, right = p[kinds == k][order], np.cumsum(y[kinds == k][order]) / np.arange(1, len(order) + 1)
        enough = np.flatnonzero((right >= precision) & (np.append(scores[1:], -1) < scores))  # equal scores are chosen together
        thresholds.append(max(0.5, scores[enough[-1]]) if len(enough) else 1.1)
    return trees, np.array(thresholds)


def find_personal_data(text: str | None, trees: BoostedTrees, thresholds: np.ndarray) -> list[tuple[int, int, str, bool]]:
    """Start, end, kind and whether a base pattern found it, by start, kind and end; a missing text has none."""
    text = text or ""
    base = base_spans(text)
    have = set(base)
    more = [span for span in proposals(text) if span not in have]
    if more:
        chosen = trees.probability(np.array([features(text, *span) for span in more])) >= thresholds[[KINDS.index(kind) for *_, kind in more]]
        # What lies within a base span tells nothing new: one that starts no later ends no earlier.
        starts, ends = sorted(s for s, *_ in base), list(accumulate((e for _, e, _ in sorted(base)), max))
        more = [span for span, yes in zip(more, chosen) if yes and not ((k := bisect_right(starts, span[0])) and ends[k - 1] >= span[1])]
    return sorted([*((*span, True) for span in base), *((*span, False) for span in more)], key=lambda x: (x[0], KINDS.index(x[2]), x[1]))


def personal_data(text: str | Column) -> Column:
    """The spans of a text column, in characters with the end exclusive, ordered by place."""
    trees, thresholds = selector()

    def found(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[dict(zip(("start", "end", "kind", "is_base"), x)) for x in find_personal_data(t, trees, thresholds)] for t in batch], batch.index, object)

    found.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(found, SPANS)(text)


def without_spans(text: str | None, spans: list[tuple[int, int, str, bool]]) -> str | None:
    """``text`` with its spans replaced by their kind, like ``[email]``; spans that overlap are one, named by the first."""
    out, at = [], 0
    for start, end, kind, _ in spans:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]]) if spans else text


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced. A missing text stays missing; ``n_chars``, if there, is set anew."""
    trees, thresholds = selector()

    def redacted(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([without_spans(t, find_personal_data(t, trees, thresholds)) for t in batch], batch.index, object)

    redacted.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    out = in_small_batches(docs).withColumn(text, F.pandas_udf(redacted, T.StringType())(text))
    return out.withColumn("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of what the base patterns found, and all spans."""
    docs = in_small_batches(spark.read.parquet(f"{sf_dir}/documents.parquet")).select("doc_id", personal_data("text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda x: x.is_base & (x.kind == kind))).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start.cast("string"), x.end.cast("string"))), ",")
    return docs.select("doc_id", *map(count, KINDS), F.sha2(joined(F.filter("found", lambda x: x.is_base)), 256).alias("base_sha256"), joined("found").alias("spans"))
