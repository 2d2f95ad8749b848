"""Synthetic labelled examples for bootstrapping the span models until reviewed findings exist.

Every value is random or a placeholder; none is real personal data or a working credential. A model
trained only on these learns formats and context keywords, but no corpus-specific patterns.
"""

import string
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    nvl,
    pmod,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from pulsecard.functions.literals import typed_literal

# In templates, each of these wildcards is replaced with a random character from its alphabet.
ALPHABETS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase + "234567",
    "%": "0123456789abcdef",
    "¬": "0123456789ABCDEF",
    "&": string.ascii_letters + string.digits,
    "¤": "!#$%&*?+",
    "§": ",;()[]>@",
}

_FILLER_TEMPLATES = (
    "",
    "~~~ ~~~~~~ ~~",
    "~~~~~~~~ ~~ ~~~~,",
    "~~~~ ~~~~~~~~~~ ~~~ ~~~~~~~ ~~~~~ ~~~~~~~~.",
)
_PRODUCTION_PATHS = (
    "",
    "~~~~#",
    "src/~~~~.py",
    "config/~~~~.yaml",
    ".env",
    "deploy/~~~~~.sh",
)
_TEST_PATHS = (
    "tests/test_~~~~.py",
    "docs/~~~~~.md",
    "examples/~~~~.js",
    "fixtures/~~~.json",
)


@dataclass(frozen=True)
class ExampleRecipe:
    """Templates for examples that insert one of ``values`` at the ``{}`` in one of ``settings``.

    Attributes:
        kind: The entity type of the value, or None for a negative example.
    """

    kind: str | None
    values: Sequence[str]
    settings: Sequence[str]
    paths: Sequence[str] = _PRODUCTION_PATHS + _TEST_PATHS


_BARE_CONTEXTS = ("{}", "{}", "{},", "{}.", "({})")
_NUMBER_TEMPLATES = ("#" * 9, "#" * 10, "#" * 11, "#" * 13, "#" * 15, "#" * 16)
_PHONE_TEMPLATES = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0## #### ####",
    "0# ## ## ## ##",
)
_CARD_TEMPLATES = ("4### #### #### ####", "5###-####-####-####", "37## ###### #####")
_DATE_TEMPLATES = ("19##-0#-1#", "1#/0#/19##", "2#.0#.19##", "#/1#/200#")
_COMMERCE_CONTEXTS = (
    "order {}",
    "invoice no. {}",
    "tracking number: {}",
    "serial {}",
    "ref {}",
    "ISBN {}",
)

PII_RECIPES = (
    ExampleRecipe(
        "email",
        ("~~~~.~~~~~@~~~~~.com", "~~~##@~~~~.~~~~~.org"),
        (*_BARE_CONTEXTS, "mail {}"),
    ),
    ExampleRecipe(
        "email",
        ("~~~~ [at] ~~~~~ [dot] com", "~~~~(at)~~~~~.org"),
        (*_BARE_CONTEXTS, "write to {}"),
    ),
    ExampleRecipe(
        "email",
        ("~~~~ at ~~~~~ dot com", "~~~.~~~~ at ~~~~ dot org"),
        ("{}", "email: {}"),
    ),
    ExampleRecipe(
        "email", ("~~~~~ at ~~~~~.com",), ("email {}", "contact: {}", "write to {}")
    ),
    ExampleRecipe(
        None,
        ("~~~~~ at ~~~~~.com", "online at ~~~~.org"),
        (*_BARE_CONTEXTS, "read {}", "see {}"),
    ),
    ExampleRecipe(
        "ip", ("1##.##.1#.#", "##.1##.#.##"), (*_BARE_CONTEXTS, "host {}", "from ip {}")
    ),
    ExampleRecipe(
        "ip",
        ("2001:db8:%%%%::%%:%", ":".join(["%%%%"] * 8), "fe80::%%%:%%%%"),
        _BARE_CONTEXTS,
    ),
    ExampleRecipe(
        None,
        ("1#:2#:3#", "0#:4#:1#:0#", "#:#:#", "add::face"),
        (*_BARE_CONTEXTS, "at {}", "time {}"),
    ),
    ExampleRecipe(
        None,
        ("1#.#.9###.1##", "#.#.#.9###"),
        (*_BARE_CONTEXTS, "version {}", "build {}"),
    ),
    ExampleRecipe("card", _CARD_TEMPLATES, (*_BARE_CONTEXTS, "card {}", "visa: {}")),
    ExampleRecipe(
        "card",
        _NUMBER_TEMPLATES[3:],
        ("card number {}", "credit card: {}", "{} expires 0#/2#"),
    ),
    ExampleRecipe(
        "phone",
        ("+1 (###) ###-####", "+## ### #######", *_PHONE_TEMPLATES),
        (*_BARE_CONTEXTS, "tel. {}"),
    ),
    ExampleRecipe(
        "phone",
        (*_NUMBER_TEMPLATES[:3], "###-####"),
        ("call {}", "phone: {}", "fax {}", "{} (mobile)"),
    ),
    ExampleRecipe("ssn", ("1##-#1-1###", "4##-2#-##2#"), (*_BARE_CONTEXTS, "SSN {}")),
    ExampleRecipe(
        "ssn", ("2###1###1", "3## 4# ###5"), ("SSN: {}", "social security number {}")
    ),
    ExampleRecipe(
        "iban",
        ("DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"),
        _BARE_CONTEXTS,
    ),
    ExampleRecipe(
        "iban",
        ("FR##" + " ####" * 5, "NL##BANK" + "#" * 10),
        ("IBAN {}", "account: {}"),
    ),
    ExampleRecipe(
        None,
        ("XK##" + "^" * 14, "RR" + "#" * 16),
        (*_BARE_CONTEXTS, *_COMMERCE_CONTEXTS),
    ),
    ExampleRecipe(
        "birthdate",
        _DATE_TEMPLATES,
        ("born {}", "date of birth: {}", "DOB {}", "birthday is {}"),
    ),
    ExampleRecipe(
        None,
        _DATE_TEMPLATES,
        (*_BARE_CONTEXTS, "on {}", "updated {}", "published: {}", "date: {}"),
    ),
    ExampleRecipe(
        None,
        (*_NUMBER_TEMPLATES, "### ### ###", "####-####", "##.######"),
        (*_BARE_CONTEXTS, "{} bytes"),
    ),
    ExampleRecipe(
        None,
        (
            *_NUMBER_TEMPLATES,
            *_PHONE_TEMPLATES[1:3],
            *_CARD_TEMPLATES[:2],
            "1##-#1-1###",
        ),
        _COMMERCE_CONTEXTS,
    ),
)

_KNOWN_TOKEN_TEMPLATES = (
    "AKIA" + "^" * 16,
    "ghp_" + "&" * 36,
    "xoxb-" + "#" * 11 + "-" + "&" * 24,
    "sk_live_" + "&" * 24,
    "AIza" + "&" * 35,
    "eyJ" + "&" * 30 + ".eyJ" + "&" * 50 + "." + "&" * 43,
)
_RANDOM_STRING_TEMPLATES = tuple(
    wildcard * length for wildcard in "%¬&" for length in (16, 20, 32, 40, 64)
)
_PASSWORD_TEMPLATES = (
    "^~~~~~##¤",
    "&&&&¤&&&&&",
    "~~~#~~~##",
    "&&&&&&&&&&&&¤¤¤",
    "%%%%%%%%%%%%%%%%¤¤¤",
)
_PUNCTUATED_PASSWORD_TEMPLATES = (
    "&&&§&&&&&&&&&&&&&",
    "&&&&&&&&§&&&&&&&&",
    "&&§&&&&¤&&§&&&",
    "^~~~ ~~~~#~ ~~~##¤",
)
_PLACEHOLDERS = (
    *(
        "changeme",
        "your_api_key_here",
        "YOUR_TOKEN",
        "x" * 12,
        "X" * 32,
        "*" * 8,
        "0" * 24,
    ),
    *(
        "${DB_PASSWORD}",
        "$SECRET_KEY",
        "os.environ",
        "config.password",
        "self.token",
        "required",
    ),
    *(
        "example-secret-value",
        "process.env.API_KEY",
        "get_user_password",
        "~~~~~~~",
        "1234567890",
    ),
)
_CODE_REFERENCE_TEMPLATES = (
    *(
        "${~~_~~~~}",
        "${DB_PWD}",
        "$~~~~~~",
        "$GIT_AUTH",
        "<~~~~_~~~>",
        "{{~~~~~}}",
        "{{ENV.PW}}",
    ),
    *("get_~~~~~(~~~~)", "~~~~.~~~~(path,name)", "~~~~~~~[~~~~]", "~~~~~()"),
)
_IDENTIFIER_TEMPLATES = (
    *(
        "AbstractRequestHandlerFactory",
        "get_user_account_by_id2",
        "DEFAULT_CONNECTION_TIMEOUT",
    ),
    *(
        "src/main/~~~~~/^~~~~~~~~Service",
        "~~~~~~-~~~~~~~-20##-0#-1#",
        "^~~~~~~~~~~" * 2,
    ),
    *(
        "INTERNATIONALISATIONS",
        "UNCHARACTERISTICALLY",
        "%%%%%%%%-%%%%-4%%%-a%%%-%%%%%%%%%%%%",
    ),
)
_SECRET_CONTEXTS = (
    *(
        "password={}",
        'token = "{}"',
        "api_key: {}",
        "SECRET_KEY='{}'",
        '"client_secret": "{}",',
    ),
    *(
        "export ACCESS_TOKEN={}",
        "passwd: {}",
        'db.password = "{}"',
        "auth={}",
        "apiKey = '{}';",
    ),
)
_NON_SECRET_CONTEXTS = (
    *(
        "commit {}",
        "sha256: {}",
        "id={}",
        'checksum = "{}"',
        '"etag": "{}",',
        "md5 {}",
        "rev: {}",
    ),
    *(
        'name = "{}"',
        "~~~~~: {}",
        "~~~~={}",
        "request_id={}",
        "public_key: {}",
        "cache_key={}",
    ),
)
_QUOTED_PASSWORD_CONTEXTS = (
    'password = "{}"',
    "'passwd' => '{}',",
    '"secret": "{}"',
    "pwd := '{}'",
)
_PASSWORD_CONTEXTS = (
    *_QUOTED_PASSWORD_CONTEXTS,
    "<password>{}</password>",
    "--password {}",
    "the password is {}",
)
_COLUMN_NAME_TEMPLATES = (
    "~~~~~_id",
    "~~~~~~~_id#",
    "~~~~~_~~~~~~",
    "account_number",
    "user_id",
    "~~~~~~~~#",
)
_COLUMN_KEY_CONTEXTS = (
    "primary key: {}",
    "foreign key: {}",
    "sort_key = '{}'",
    "partitionKey: {}",
)
_NON_SECRET_PHRASES = (
    "incorrect",
    "required",
    "~~~~~~~~",
    "not set",
    "enter your password",
    "<password>",
)
_ENCRYPTED_PEM_HEADER = (
    "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC," + "¬" * 32 + "\n\n"
)
_URL_CONTEXTS = (
    "postgres://~~~~:{}@db.example.com/~~~~",
    "https://~~~~~:{}@example.org",
)
_PEM_TEMPLATE = "-----BEGIN PRIVATE KEY-----\n{}\n-----END PRIVATE KEY-----"

SECRET_RECIPES = (
    ExampleRecipe("secret", _KNOWN_TOKEN_TEMPLATES, _BARE_CONTEXTS),
    ExampleRecipe(
        "secret", _KNOWN_TOKEN_TEMPLATES, (*_SECRET_CONTEXTS, *_NON_SECRET_CONTEXTS)
    ),
    ExampleRecipe("secret", _RANDOM_STRING_TEMPLATES, _SECRET_CONTEXTS),
    ExampleRecipe(
        "secret",
        _RANDOM_STRING_TEMPLATES,
        (*_SECRET_CONTEXTS, "Authorization: Bearer {}", "my token is {}"),
    ),
    ExampleRecipe("secret", _PASSWORD_TEMPLATES, _SECRET_CONTEXTS, _PRODUCTION_PATHS),
    ExampleRecipe("secret", ("&" * 12, "~~~#~~~##", "%" * 24), _URL_CONTEXTS),
    ExampleRecipe(
        "secret",
        [_PEM_TEMPLATE.format("\n".join(["&" * 64] * n)) for n in (1, 3, 9)],
        ("{}",),
    ),
    ExampleRecipe(
        "secret",
        [_PEM_TEMPLATE.format(_ENCRYPTED_PEM_HEADER + "\n".join(["&" * 64] * 2))],
        ("{}",),
    ),
    ExampleRecipe(
        "secret",
        _PUNCTUATED_PASSWORD_TEMPLATES,
        _QUOTED_PASSWORD_CONTEXTS,
        _PRODUCTION_PATHS,
    ),
    ExampleRecipe(
        "secret",
        (*_PASSWORD_TEMPLATES, "&" * 12, "&" * 16, "&&&#&&#&&&"),
        _PASSWORD_CONTEXTS,
        _PRODUCTION_PATHS,
    ),
    ExampleRecipe(None, (*_NON_SECRET_PHRASES, *_PLACEHOLDERS), _PASSWORD_CONTEXTS),
    ExampleRecipe(
        None, _CODE_REFERENCE_TEMPLATES, (*_SECRET_CONTEXTS, *_PASSWORD_CONTEXTS)
    ),
    ExampleRecipe(None, _COLUMN_NAME_TEMPLATES, _COLUMN_KEY_CONTEXTS),
    ExampleRecipe(None, _PASSWORD_TEMPLATES[:3], _SECRET_CONTEXTS, _TEST_PATHS),
    ExampleRecipe(None, _PLACEHOLDERS, _SECRET_CONTEXTS),
    ExampleRecipe(None, _PLACEHOLDERS, (*_SECRET_CONTEXTS, *_URL_CONTEXTS)),
    ExampleRecipe(
        None,
        ("AKIA" + "X" * 16, "ghp_" + "x" * 36, _PEM_TEMPLATE.format("your key")),
        _BARE_CONTEXTS,
    ),
    ExampleRecipe(
        None, _RANDOM_STRING_TEMPLATES, (*_BARE_CONTEXTS, *_NON_SECRET_CONTEXTS)
    ),
    ExampleRecipe(
        None, _IDENTIFIER_TEMPLATES, (*_BARE_CONTEXTS, *_NON_SECRET_CONTEXTS)
    ),
    ExampleRecipe(
        None,
        ("~~~~~~~~", "######", "#.##.##", "1#:2#:3#", "//~~~~.com/~~~~"),
        _NON_SECRET_CONTEXTS,
    ),
)


def generate_pii_examples(spark: SparkSession, copies: int = 120) -> DataFrame:
    """Generate rows with a ``text`` and the ``spans`` of all PII in it."""
    spans = F.filter(
        array(struct("kind", "start", "end")), lambda span: span["kind"].isNotNull()
    )
    return _generate_examples(spark, PII_RECIPES, copies).select(
        "text", spans.alias("spans")
    )


def generate_secret_examples(spark: SparkSession, copies: int = 200) -> DataFrame:
    """Generate rows with ``text``, ``path``, ``start``, ``end`` and an ``is_secret`` span label."""
    examples = _generate_examples(spark, SECRET_RECIPES, copies)
    return examples.withColumn("is_secret", col("kind").isNotNull()).drop("kind")


def _generate_examples(
    spark: SparkSession, recipes: Sequence[ExampleRecipe], copies: int
) -> DataFrame:
    array_fields_ddl = ", ".join(
        f"{name}: array<string>" for name in ("values", "settings", "paths")
    )
    recipe_array = typed_literal(
        list(map(asdict, recipes)), f"array<struct<kind: string, {array_fields_ddl}>>"
    )
    recipe = recipe_array[(col("id") % len(recipes)).cast("int")]
    fillers = lit(list(_FILLER_TEMPLATES))
    context_parts = split(_choose_by_hash(recipe["settings"], 1), r"\{\}")
    parts = spark.range(len(recipes) * copies).select(
        recipe["kind"].alias("kind"),
        _fill_template(
            concat_ws(" ", _choose_by_hash(fillers, 2), context_parts[0]), 3
        ).alias("before"),
        _fill_template(_choose_by_hash(recipe["values"], 4), 5).alias("value"),
        _fill_template(
            concat_ws(" ", context_parts[1], _choose_by_hash(fillers, 6)), 7
        ).alias("after"),
        _fill_template(_choose_by_hash(recipe["paths"], 8), 9).alias("path"),
    )
    return parts.select(
        concat("before", "value", "after").alias("text"),
        "path",
        "kind",
        F.length("before").alias("start"),
        (F.length("before") + F.length("value")).alias("end"),
    )


def _choose_by_hash(choices: Column, *salt: int | Column) -> Column:
    return choices[pmod(xxhash64("id", *map(lit, salt)), size(choices)).cast("int")]


def _fill_template(template: Column, salt: int) -> Column:
    chars_by_wildcard = {
        wildcard: list(alphabet) for wildcard, alphabet in ALPHABETS.items()
    }
    alphabets = typed_literal(chars_by_wildcard, "map<string, array<string>>")
    chars = transform(
        split(template, ""),
        lambda char, i: nvl(_choose_by_hash(alphabets[char], salt, i), char),
    )
    return array_join(chars, "")
