"""Licence notices and identifiers in texts.

One Aho-Corasick automaton finds notice phrases and identifier tags among the words of a text.
The expression behind a tag (such as ``MIT OR (GPL-2.0 WITH Classpath-exception-2.0)``) is
ordered by a shunting-yard parser and evaluated to how freely the text may be used.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases that every scan counts, by label.
NOTICES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Further notice phrases, by label.
MORE_NOTICES = {
    "gnu general public license version 3": "gpl-3.0",
    "gnu general public license version 2": "gpl-2.0",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl-3.0",
    "mozilla public license": "mpl-2.0",
    "3 clause bsd license": "bsd-3-clause",
    "bsd 3 clause": "bsd-3-clause",
    "bsd 2 clause": "bsd-2-clause",
    "cc by sa": "cc-by-sa",
    "cc by 4 0": "cc-by",
    "dedicated to the public domain": "public-domain",
}
TAG = "spdx license identifier"
#: Labels of identifiers that a notice phrase also has.
ALIASES = {"apache-2.0": "apache-2", "cc-by-nc-4.0": "cc-by-nc", "cc-by-sa-4.0": "cc-by-sa", "cc-by-4.0": "cc-by"}
#: How freely a text may be used under a licence, by the label's beginning.
FREEDOM = {"mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "public": 1.0, "cc0": 1.0, "unlicense": 1.0, "cc-by-nc": 0.2,
           "cc-by-sa": 0.6, "cc-by": 0.9, "mpl": 0.7, "lgpl": 0.6, "gpl": 0.4, "agpl": 0.3}
UNKNOWN_FREEDOM = 0.1
#: Beginnings of licence identifiers; a version or variant may follow after a hyphen.
FAMILIES = frozenset("""
    0bsd aal afl agpl apache apsl artistic beerware blueoak boost bsd bsl busl bzip2 cal caldera cc cc0 cddl cdla cecill cern
    clartistic cpal cpl curl drl ecl efl elastic epl etalab eudatagrid eupl fair freebsd fsfap fsful ftl gfdl glide gpl hpnd icu ijg
    imagemagick intel ipa ipl isc jasper json lgpl libpng liliq lpl lppl mit mpl ms mulanpsl naist nasa ncsa ngpl nokia npl ntp
    oclc odbl odc ofl ogl oldap openssl osl parity pddl php polyform postgresql psf python qpl rpl rpsl ruby sgi simpl sissl sleepycat
    spl sspl tcl ucl unicode unlicense upl vim vsl w3c watcom wtfpl x11 xnet zend zlib zpl licenseref""".split())
#: An exception loosens the licence it stands with.
EXCEPTION_GAIN = 0.2
STRENGTH = {"OR": 1, "AND": 2, "WITH": 3}

_WORDS = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_TAG = re.compile(r"SPDX-License-Identifier", re.IGNORECASE)
_LINE = re.compile(r"[^\r\n]*")
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")


def freedom(label: str) -> float:
    names = [name for name in FREEDOM if label.startswith(name)]
    return FREEDOM[max(names, key=len)] if names else UNKNOWN_FREEDOM


def is_licence(identifier: str) -> bool:
    return identifier.lower().rstrip("+").split("-")[0] in FAMILIES


def is_exception(identifier: str) -> bool:
    return "-exception" in identifier.lower() or identifier.lower().endswith("-note")


def postfix(expression: str) -> list[str]:
    """The longest valid licence expression at the start of a text, in postfix order.

    WITH binds before AND, and AND before OR. Text that does not start with one gives [], as
    do words that are no licence identifiers.
    """
    out, waiting, operand, best = [], [], True, []
    for token in _TOKEN.findall(expression):
        name = token.upper()
        if operand:  # a licence or an opening bracket must follow
            if token == "(":
                waiting.append(token)
                continue
            known = is_exception if waiting and waiting[-1] == "WITH" else is_licence
            if token == ")" or name in STRENGTH or not known(token.rstrip(".:")):
                break
            token = token.rstrip(".:")
            out.append(token)
            operand = False
        elif name in STRENGTH:
            while waiting and STRENGTH.get(waiting[-1], 0) >= STRENGTH[name]:
                out.append(waiting.pop())
            waiting.append(name)
            operand = True
            continue
        elif token == ")" and "(" in waiting:
            while (top := waiting.pop()) != "(":
                out.append(top)
        else:
            break
        if "(" not in waiting:
            best = out + waiting[::-1]
    return best


def evaluate(tokens: list[str]) -> tuple[set[str], float]:
    """Labels of a postfix expression and the freedom it grants.

    OR leaves the choice of the freer side, AND binds to the stricter one, and WITH loosens
    its licence.
    """
    stack: list[tuple[set[str], float]] = []
    for token in tokens:
        if token in STRENGTH:
            (right, b), (left, a) = stack.pop(), stack.pop()
            if token == "WITH":
                stack.append((left, min(1.0, a + EXCEPTION_GAIN)))
            else:
                stack.append((left | right, max(a, b) if token == "OR" else min(a, b)))
        else:
            label = token.lower().rstrip("+")
            label = ALIASES.get(label, label)
            stack.append(({label}, freedom(label)))
    return stack[-1] if stack else (set(), 1.0)


def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in [*NOTICES, *MORE_NOTICES, TAG]:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan(text: bytes, automaton: ahocorasick.Automaton) -> tuple:
    found = text.translate(_WORDS).split()
    joined = b" ".join([b"", *found, b""]).decode("latin-1")
    base, labels, starts, score, tagged = set(), set(), [], 1.0, False
    spaces, seen = 0, 0  # spaces among the characters seen so far
    for end, phrase in automaton.iter(joined):
        if phrase == TAG:
            tagged = True
            continue
        label = NOTICES.get(phrase) or MORE_NOTICES[phrase]
        labels.add(label)
        score = min(score, freedom(label))
        if phrase in NOTICES:
            base.add(label)
            spaces, seen = spaces + joined.count(" ", seen, end + 1), end + 1
            starts.append(spaces - phrase.count(" ") - 2)
    if tagged:
        # An expression ends with its line or before the next tag.
        for behind in _TAG.split(text.decode("utf-8", "replace"))[1:]:
            names, own = evaluate(postfix(_LINE.match(behind)[0]))
            labels |= names
            score = min(score, own)
    return (len(found), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), score if labels else 0.0)


_COLUMNS = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
            "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licence labels of every row of (doc_id, text).

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the phrases in NOTICES),
    ``first_word`` and ``last_word`` (where the first and last of those start, from 0),
    ``base_labels`` (theirs), ``labels`` (all) and ``score``: from 0 to 1 how freely the
    text may be used under all that was found, 0 where nothing was. Null and empty texts have
    no words and no labels. Repeated rows are each scanned; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for batch in batches:
            if batch.num_rows:
                rows = [scan(text.as_py() or b"", automaton) for text in batch["text"]]
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), _COLUMNS.values())]
                yield pa.record_batch([batch["doc_id"], *columns], names=["doc_id", *_COLUMNS])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                                 "base_labels string, labels string, score double")


#: Word counts and places of the phrases in NOTICES, in DuckDB SQL.
NOTICE_PLACES_SQL = r"""
WITH words AS (
  SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w FROM documents),
phrases(label, p) AS (VALUES ('mit', ['under', 'the', 'mit', 'license']), ('apache-2', ['apache', 'license', 'version', '2']),
                             ('cc-by-nc', ['cc', 'by', 'nc'])),
places AS (
  SELECT doc_id, label, unnest(list_filter(range(len(w)), lambda i: w[i + 1] = p[1] AND w[i + 1:i + len(p)] = p)) AS place
  FROM words, phrases)
SELECT words.doc_id, len(any_value(w)) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM words LEFT JOIN places USING (doc_id) GROUP BY words.doc_id
"""


def scan_licenses_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices and identifiers of every document."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
