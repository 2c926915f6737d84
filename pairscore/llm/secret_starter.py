"""Synthetic labelled findings for bootstrapping a secret scanner until reviewed training data is available.

All values are randomly generated from a seed. None is, or ever was, a real credential.
"""

import random
import string
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pairscore.llm.secret_candidates import CONTEXT_CHARS, TOKEN_PREFIXES

# Common words in source code identifiers and placeholders.
CODE_WORDS = tuple("""
    access account application buffer builder cache change client config connection content context controller
    default dummy element environ error event example factory field file format handler header here index input
    insert item list manager message method model module name number object option output password placeholder
    private process provider public query redacted replace request required response result sample secret server
    service session settings source status string system table test token type update user value version your
    """.split())

_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits
_CREDENTIAL_NAMES = "password passwd secret token api_key apiKey access_token client_secret auth_token key".split()
_IDENTIFIER_NAMES = "commit sha256 md5 checksum etag request_id uuid digest revision build_id cache_key".split()
_TEMPLATES = (
    '{} = "|"',
    "{}='|'",
    "{}=|",
    "{}: |",
    '"{}": "|",',
    "export {}=|",
    "{} |",
    "the {} is |",
)
_QUOTED_TEMPLATES = ('{} = "|"', "{}='|'", '"{}": "|",')
_PATHS = (
    None,
    None,
    None,
    "src/client.py",
    "config/settings.yml",
    ".env",
    "docs/setup.md",
    "tests/test_login.py",
)


def generate_synthetic_findings(
    spark: SparkSession, words: Sequence[str] = (), rows: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate a balanced set of credentials and false positives, with context from ``words`` and ``CODE_WORDS``."""
    generator = _FindingGenerator(seed, sorted({*words, *CODE_WORDS}))
    findings = [
        generator.secret() if i % 2 else generator.look_alike() for i in range(rows)
    ]
    schema = pa.schema(
        {
            **dict.fromkeys(("value", "before", "after", "path"), pa.string()),
            "is_secret": pa.bool_(),
        }
    )
    # Use a single partition so the random forest draws the same samples on any cluster.
    return spark.createDataFrame(pa.Table.from_pylist(findings, schema)).coalesce(1)


class _FindingGenerator:
    def __init__(self, seed: int, words: Sequence[str]):
        self._random = random.Random(seed)
        self._words = words

    def secret(self) -> dict:
        choice = self._random.choice
        prefix = choice(TOKEN_PREFIXES)
        token = prefix + (
            self._drawn(_BASE62[26:], 16, 16)
            if prefix == "AKIA"
            else self._drawn(_BASE62, 24, 80)
        )
        password = self._drawn(_BASE62 + "!#$%*", 10, 24)
        delimited_password = choice(" ,;&").join(
            self._drawn(_BASE62 + "!#$%*,;&", 3, 9)
            for _ in range(self._random.randint(2, 4))
        )
        cases = (
            (token, choice(["|", self._layout(_CREDENTIAL_NAMES)])),
            (self._opaque(), self._layout(_CREDENTIAL_NAMES)),
            (self._opaque(), self._layout(_CREDENTIAL_NAMES)),
            (password, self._layout(_CREDENTIAL_NAMES)),
            (delimited_password, self._layout(_CREDENTIAL_NAMES, _QUOTED_TEMPLATES)),
            (password, f"https://{choice(CODE_WORDS)}:|@{choice(CODE_WORDS)}.test"),
            (choice([token, self._opaque()]), "Authorization: Bearer |"),
            (
                self._drawn(_BASE62 + "+/\n", 64, 1600),
                "BEGIN PRIVATE KEY-----\n|\n-----END PRIVATE KEY",
            ),
        )
        return self._finding(*choice(cases), choice(_PATHS), is_secret=True)

    def look_alike(self) -> dict:
        choice = self._random.choice
        parts = self._random.choices(
            choice([CODE_WORDS, self._words]), k=self._random.randint(3, 6)
        )
        name = choice("_-/").join(parts)
        var_name = "_".join(self._random.choices(CODE_WORDS, k=2))
        names = [
            name,
            name.upper(),
            f"{name}-{self._random.randint(1, 2030)}",
            "".join(map(str.title, parts)),
        ]
        references = [
            f"${{{var_name.upper()}}}",
            f"<{var_name}>",
            f"os.environ[{var_name}]",
            f"settings.{var_name}",
            f"{var_name}()",
        ]
        placeholders = [
            f"your_{var_name}_here",
            choice(parts),
            choice("x*0X") * self._random.randint(8, 40),
            "1234567890" * 2,
        ]
        phrases = [
            choice([" ", ", ", ";", "&"]).join(parts),
            " ".join(parts).capitalize(),
            f" + {var_name} + ",
        ]
        cases = (
            (self._opaque(), self._layout(_IDENTIFIER_NAMES)),
            (
                self._opaque(),
                choice(["|", '"|"', "https://files.test/|", "data:image/png;base64,|"]),
            ),
            (
                choice(
                    [*names, "".join(parts).upper(), self._drawn(string.digits, 20, 30)]
                ),
                "|",
            ),
            (
                choice(names + references),
                self._layout(_CREDENTIAL_NAMES + _IDENTIFIER_NAMES),
            ),
            (choice(references + placeholders), self._layout(_CREDENTIAL_NAMES)),
            (choice(phrases), self._layout(_CREDENTIAL_NAMES, _QUOTED_TEMPLATES)),
            (
                choice(references + placeholders),
                f"https://{choice(CODE_WORDS)}:|@{choice(CODE_WORDS)}.test",
            ),
            (
                choice(TOKEN_PREFIXES) + choice(placeholders),
                choice(["|", self._layout(_CREDENTIAL_NAMES)]),
            ),
        )
        return self._finding(
            *choice(cases),
            choice((*_PATHS, "package-lock.json", "examples/demo.py")),
            is_secret=False,
        )

    def _drawn(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._random.choices(
                alphabet, k=self._random.randint(min_length, max_length)
            )
        )

    def _opaque(self) -> str:
        """Generate a random string whose format could equally be a key, a checksum or an id."""
        hex_length = self._random.choice((32, 40, 64))
        random_uuid = str(uuid.UUID(int=self._random.getrandbits(128)))
        hexadecimal = self._drawn(_HEX, hex_length, hex_length)
        base64 = self._drawn(_BASE62 + "+/", 32, 88)
        variants = [
            hexadecimal,
            hexadecimal,
            hexadecimal.upper(),
            self._drawn(_BASE62, 20, 64),
            base64,
            random_uuid,
        ]
        return self._random.choice(variants)

    def _layout(
        self, names: Sequence[str], templates: Sequence[str] = _TEMPLATES
    ) -> str:
        name = self._random.choice(names)
        return self._random.choice(templates).format(
            self._random.choice([name, name, name.upper()])
        )

    def _finding(
        self, value: str, template: str, path: str | None, is_secret: bool
    ) -> dict:
        prefix, suffix = template.split("|")
        words = self._random.choice([CODE_WORDS, self._words, self._words])
        left_context, right_context = (
            " ".join(self._random.choices(words, k=self._random.randint(0, 8)))
            for _ in range(2)
        )
        before = f"{left_context} {prefix}"[-CONTEXT_CHARS:]
        after = f"{suffix} {right_context}"[:CONTEXT_CHARS]
        return {
            "value": value,
            "before": before,
            "after": after,
            "path": path,
            "is_secret": is_secret,
        }
