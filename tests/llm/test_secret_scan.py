"""Tests for secret scanning and redaction. All keys, passwords and digests here are fake and grant no access."""

import base64
import hashlib
import random
import string
import uuid

import pytest

from fundtide.llm.queries import RANK_FILE
from fundtide.llm.secret_scan import SecretScanner
from tests.comparing import values
from tests.llm import making

RANDOM_KEY = "".join(
    random.Random(7).choices(string.ascii_letters + string.digits, k=32)
)
ACCESS_KEY = "AKIA" + "MADEUP0FORTEST00"


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner.load(RANK_FILE)


def find_secrets(scanner: SecretScanner, text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end in scanner.find(making.to_string_array([text]))[0]
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('🙂é PassWord\' : "twelve_chars"', [("assign", "twelve_chars")]),
        ("apikey=elevenchars secret\t=twelve_chars ſecret=twelve_chars", []),
        ("token=secret : twelve_chars", []),
        (
            "token = 0123456789abcdef",
            [("assign", "0123456789abcdef"), ("hex", "0123456789abcdef")],
        ),
        ("0123456789abcde 0123456789ABCDEF", []),
        (f"{ACCESS_KEY[:17]} {ACCESS_KEY[:18]}", [("access", ACCESS_KEY[:18])]),
        (f"use {RANDOM_KEY}, please", [("random", RANDOM_KEY)]),
        (f"api_key: {RANDOM_KEY}", [("assign", RANDOM_KEY)]),
    ],
)
def test_finds_expected_spans(scanner, text, expected):
    assert find_secrets(scanner, text) == expected


def test_detects_random_strings_by_token_density(scanner):
    rng = random.Random(8)
    keys = [
        base64.b64encode(rng.randbytes(rng.randrange(16, 48))).decode()
        for _ in range(1000)
    ]
    detected = [
        ("random", key) in find_secrets(scanner, f"see ({key}).") for key in keys
    ]
    assert sum(detected) > 985


@pytest.mark.parametrize("alphabet", [string.ascii_lowercase, string.ascii_uppercase])
def test_detects_all_lowercase_and_all_uppercase_random_strings(scanner, alphabet):
    rng = random.Random(10)
    keys = ["".join(rng.choices(alphabet, k=32)) for _ in range(1000)]
    assert (
        sum(("random", key) in find_secrets(scanner, f"see ({key}).") for key in keys)
        > 800
    )


def test_digests_public_ids_and_words_are_not_flagged_as_random(scanner):
    rng = random.Random(9)
    digests = [
        hashlib.new(name, b"made up") for name in ("md5", "sha1", "sha256", "sha512")
    ]
    benign_texts = [
        *(
            f"commit/{digest.hexdigest()} {digest.hexdigest().upper()}"
            for digest in digests
        ),
        *(
            f"{digest.name}-{base64.b64encode(digest.digest()).decode()}"
            for digest in digests
        ),
        *(str(uuid.UUID(int=rng.getrandbits(128))) for _ in range(50)),
        *("".join(making.generate_words(rng, 8)).capitalize() for _ in range(50)),
        f"checksum: {RANDOM_KEY}",
        "getHTTPResponseCodeFromUrl2 MAX_RETRY_COUNT_PER_HOST usr/local/lib/python3/site-packages",
        "Geschwindigkeitsbegrenzung angstschreeuwverhalen ACGTTGCGCTTGGCCATCGTCGGCTAGCTTGC",
        "3141592653589793238462643383 ---------------------------- to-be-or-not-to-be-is-it",
    ]
    assert [
        span
        for text in benign_texts
        for span in find_secrets(scanner, text)
        if span[0] == "random"
    ] == []


def test_redaction_removes_all_secrets_and_preserves_other_text(spark, scanner):
    long_text = making.generate_text()
    cases = {
        f"é token={ACCESS_KEY}.x and {RANDOM_KEY}": "é token=[SECRET] and [SECRET]",
        f"{long_text} {ACCESS_KEY}": f"{long_text} [SECRET]",
        **{text: text for text in making.EDGE_CASE_TEXTS[:-1]},
    }
    documents_df = making.create_documents_df(spark, enumerate([*cases, *cases]))
    redacted_df = scanner.redact(documents_df)
    assert redacted_df.columns == [*documents_df.columns, "secrets"]
    assert values(redacted_df, "text", "doc_id") == [*cases.values()] * 2
    assert values(redacted_df, "secrets", "doc_id") == values(
        scanner.scan(documents_df), "secrets", "doc_id"
    )
    assert not any(values(scanner.scan(redacted_df), "secrets", "doc_id"))
    assert scanner.redact(making.create_documents_df(spark, [])).collect() == []
