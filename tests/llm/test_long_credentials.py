"""Credentials of any length, and what stands beside them."""

from quill.llm import credentials

# The credentials below are made up.
ACCESS, OPAQUE = "AKIA" + "ABCDEFGH12345678", "aB3dE5fG7hI9" * 100


def kinds(text):
    return [k for _, _, k in credentials.find_secrets(text.encode())]


def test_long_opaque_tokens_are_found_and_redacted(spark):
    text = f"{ACCESS} {OPAQUE}== end"
    assert credentials.find_secrets(text.encode()) == [(0, 20, "access"), (21, 21 + len(OPAQUE) + 2, "opaque")]
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert credentials.redact_secrets(docs).first()["text"] == "[secret] [secret] end"


def test_neighbours_of_long_secrets_are_linked():
    secret = f"token={OPAQUE}"
    assert kinds(f"{secret} user_id=abcdef12") == ["assign", "account"]
    assert kinds(f"{secret}{' ' * 399} user_id=abcdef12") == ["assign", "account"]
    assert kinds(f"{secret}{' ' * 400} user_id=abcdef12") == ["assign"]
    assert kinds(f"{ACCESS} {secret} https://api.test/v1") == ["access", "assign"]
    assert kinds(f"{secret} {ACCESS} https://api.test/v1") == ["assign", "access", "endpoint"]
    assert kinds(f"token=abcdefgh {secret} user_id=abcdef12 https://api.test/v1") == ["assign", "assign", "account", "endpoint"]


def test_endpoints_that_hold_credentials():
    assert kinds("https://api.test/v1?user_id=abcdef12&token=abcdefgh") == ["endpoint", "account", "assign"]
    assert kinds("https://api.test/v1?user_id=abcdef12") == []
    assert kinds(f"https://api.test/v1?user_id=abcdef12 {' ' * 500} token=abcdefgh") == ["assign"]
