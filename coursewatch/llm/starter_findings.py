"""Synthetic labelled findings for teams that have no training data of their own yet.

Real secrets cannot be shipped as training data. Instead, random values in credential formats and
harmless look-alikes are injected into corpus snippets and labelled by how they were generated.
Human-labelled findings should replace or supplement these.
"""

import base64
import random
import re
import string
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, pmod, substr, xxhash64

from coursewatch.llm.char_cnn import AFTER, BEFORE
from coursewatch.llm.documents import texts
from coursewatch.llm.secret_candidates import propose
from coursewatch.llm.secret_scan import FINDING_SCHEMA

_SNIPPET_CHARACTERS = 200
_ALPHANUMERIC = string.ascii_letters + string.digits

# Publicly documented prefixes of API tokens.
_TOKEN_PREFIXES = "ghp_ gho_ glpat- xoxb- sk- sk_live_ AIza hf_ npm_ eyJ".split()
# Templates for the text around a value: credential, digest and neutral contexts.
_CREDENTIAL_TEMPLATES = (
    'password = "{}"',
    "PASSWORD={}",
    "pwd: {}",
    "pass={};",
    "passphrase: '{}'",
    '"client_secret": "{}",',
    "private_key={}",
    "x-api-key: {}",
    "auth = '{}'",
    "credentials: {}",
    'token = "{}"',
    "Authorization: Bearer {}",
    "postgres://admin:{}@db.example.com",
    "https://deploy:{}@example.org/",
)
_DIGEST_TEMPLATES = (
    "commit {}",
    "sha256: {}",
    "md5 {}",
    "checksum = {}",
    'ETag: "{}"',
    "digest {}",
)
_PLAIN_TEMPLATES = ("{}", "{}", "{}.", '"{}"', "({})", "= {}")
# Common words in code identifiers, and credential placeholders used in documentation.
_CODE_WORDS = (
    "get set user name file path config value request handler service client index data test build "
    "release version module default manager factory images static content report table update"
).split()
_PLACEHOLDERS = (
    "${{{}}} <{}> {{{{{}}}}} ${} %{}% YOUR_{}_HERE os.environ[{}] settings.{} getenv({}) "
    "xxxxxxxx ******** changeme example required password REDACTED"
).split()


def generate_synthetic_findings(
    docs: DataFrame, count: int = 10_000, max_snippets: int = 500, seed: int = 42
) -> DataFrame:
    """Generate about ``count`` ``FINDING_SCHEMA`` rows from at most ``max_snippets`` snippets."""
    generator = _FindingGenerator(_snippets(texts(docs), max_snippets, seed), seed)
    examples = [generator.plant(is_secret=i % 2 == 0) for i in range(count)]
    findings = [
        (candidate.kind, *candidate.excerpt, candidate.row % 2 == 0)
        for candidate in propose(pa.array([content for content, _ in examples]))
        if candidate.value_start in examples[candidate.row][1]
    ]
    columns = dict(
        zip(("kind", "before", "value", "after", "is_secret"), zip(*findings))
    )
    return docs.sparkSession.createDataFrame(pa.table(columns), FINDING_SCHEMA)


def _snippets(df: DataFrame, count: int, seed: int) -> list[str]:
    """Sample up to ``count`` snippets, downsampling first to bound the data sent to the driver."""
    row_hash = xxhash64("doc_id", "text", lit(seed))
    start = pmod(row_hash, greatest(F.length("text") - _SNIPPET_CHARACTERS, lit(1))) + 1
    snippet = substr("text", start, lit(_SNIPPET_CHARACTERS)).alias("snippet")
    sampled_df = df.filter((row_hash / 2.0**64 + 0.5) * df.count() <= 2 * count)
    snippets_df = (
        sampled_df.select(row_hash.alias("draw"), snippet).distinct().orderBy("draw")
    )
    return [row.snippet for row in snippets_df.take(count)]


class _FindingGenerator:
    def __init__(self, snippets: list[str], seed: int) -> None:
        self._random = random.Random(seed)
        self._snippets = [*snippets, ""]
        self._corpus_words = re.findall("[a-z]{3,}", " ".join(snippets)) or _CODE_WORDS

    def plant(self, is_secret: bool) -> tuple[str, range]:
        """Return a short text containing a generated value, and the value's character range."""
        choice = self._random.choice
        if is_secret:
            strategies = [
                (self._token, _PLAIN_TEMPLATES),
                (self._token, _CREDENTIAL_TEMPLATES),
                (self._password, _CREDENTIAL_TEMPLATES),
                (self._password, _CREDENTIAL_TEMPLATES),
                (self._digest, _CREDENTIAL_TEMPLATES),
            ]
        else:
            strategies = [
                (self._name, _PLAIN_TEMPLATES),
                (self._name, _PLAIN_TEMPLATES),
                (self._serial_number, _PLAIN_TEMPLATES),
                (self._digest, _DIGEST_TEMPLATES),
                (self._placeholder, _CREDENTIAL_TEMPLATES),
            ]
        generate_value, templates = choice(strategies)
        value, (prefix, suffix) = generate_value(), choice(templates).split("{}")
        before = f"{self._prose(BEFORE)} {prefix}".lstrip()
        after = f"{suffix} {self._prose(AFTER)}".rstrip()
        return before + value + after, range(len(before), len(before) + len(value))

    def _prose(self, length: int) -> str:
        snippet = (
            self._random.choice(self._snippets) if self._random.random() < 0.9 else ""
        )
        return snippet[self._random.randint(0, max(len(snippet) - length, 0)) :][
            :length
        ]

    def _characters(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._random.choices(
                alphabet, k=self._random.randint(min_length, max_length)
            )
        )

    def _words(self, min_words: int, max_words: int) -> list[str]:
        vocabulary = self._random.choice([_CODE_WORDS, self._corpus_words])
        return self._random.choices(
            vocabulary, k=self._random.randint(min_words, max_words)
        )

    def _token(self) -> str:
        return self._random.choice(
            [
                self._random.choice(_TOKEN_PREFIXES)
                + self._characters(_ALPHANUMERIC, 20, 48),
                self._characters(_ALPHANUMERIC + "_-", 20, 64),
                "AKIA" + self._characters(string.ascii_uppercase + "234567", 16, 16),
                base64.b64encode(
                    self._random.randbytes(self._random.randint(16, 64))
                ).decode(),
            ]
        )

    def _password(self) -> str:
        memorable = "".join(word.title() for word in self._words(1, 2))
        memorable += self._characters(string.digits, 1, 4) + self._characters(
            "!#$%&*?", 0, 2
        )
        return self._random.choice(
            [memorable, self._characters(_ALPHANUMERIC + "!#$%&*?^~", 8, 24)]
        )

    def _digest(self) -> str:
        digest = self._random.randbytes(self._random.choice([16, 20, 32])).hex()
        return self._random.choice([digest, digest, digest.upper()])

    def _name(self) -> str:
        words = self._words(3, 7)
        words[self._random.randrange(len(words))] += self._characters(
            string.digits, 0, 4
        )
        convert_case, separator = self._random.choice(
            [
                (str.title, ""),
                (str.title, "_"),
                (str.lower, "/"),
                (str.lower, "-"),
                (str.upper, "_"),
            ]
        )
        return separator.join(map(convert_case, words))

    def _serial_number(self) -> str:
        letters = self._characters(string.ascii_uppercase, 1, 4)
        serial = letters + self._characters(string.digits, 18, 26)
        return self._random.choice(
            [serial, str(uuid.UUID(int=self._random.getrandbits(128)))]
        )

    def _placeholder(self) -> str:
        name = "_".join(self._words(1, 3))
        placeholder = self._random.choice(_PLACEHOLDERS).format(
            self._random.choice([name, name.upper()])
        )
        return placeholder if self._random.random() < 0.8 else name
