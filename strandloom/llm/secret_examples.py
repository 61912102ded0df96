"""Generate training texts for the secret tagger by injecting synthetic secrets, since real ones should not be stored.

Every value is randomly generated and is not a valid credential. Hard negatives are injected into the same contexts,
so the tagger has to use both a value's format and the surrounding words.
"""

import random
import re
import string
import uuid

_ALPHABETS = {
    "mixed": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "url": string.ascii_letters + string.digits + "-_",
    "upper": string.ascii_uppercase + string.digits,
    "hex": "0123456789abcdef",
    "digits": string.digits,
    "marks": "!#$%&*@",
}

# `<alphabet:n>` expands to n random characters, and `<word>` or `<Word>` to a word from the text.
# Publicly documented access token formats, which are identifiable as secrets in any context.
_TOKEN_TEMPLATES = (
    "ghp_<mixed:36>",
    "gho_<mixed:36>",
    "glpat-<url:20>",
    "xoxb-<digits:12>-<digits:13>-<mixed:24>",
    "sk_live_<mixed:24>",
    "sk-<mixed:48>",
    "hf_<mixed:34>",
    "npm_<mixed:36>",
    "AIza<url:35>",
    "ASIA<upper:16>",
    "eyJ<mixed:33>.eyJ<mixed:60>.<url:43>",
)
_PASSWORD_TEMPLATES = (
    "<mixed:12>",
    "<mixed:20>",
    "<mixed:32>",
    "<base64:40>",
    "<base64:22>==",
    "<url:43>",
    "<hex:24>",
    "<upper:20>",
    "<Word><digits:4><marks:1>",
    "<mixed:6><marks:1><mixed:7>",
)
_NON_SECRET_TEMPLATES = (
    "<word>",
    "<Word><Word><Word>",
    "<word><Word><Word><digits:1>",
    "<word>_<word>_<digits:2>",
    "<digits:4>",
    "<digits:16>",
    "<digits:4>-<digits:2>-<digits:2>T<digits:2>:<digits:2>:<digits:2>Z",
    "v<digits:1>.<digits:2>.<digits:1>",
    "<hex:7>",
    "#<hex:6>",
    "<uuid>",
    "/<word>/<word>/<word><digits:2>.txt",
    "<word>.<word><digits:2>@example.com",
    "https://example.org/<word>/<digits:6>?<word>=<digits:2>",
)
_PLACEHOLDERS = (
    "${<Word>}",
    "None",
    "null",
    "********",
    "...",
    "[<word>]",
    "input()",
    "true",
)
_SECRET_KEYS = (
    "password passwd pwd pass passphrase db_pass secret client_secret secret_key token auth_token api_key apikey "
    "x-api-key access_key private_key signing_key credential credentials auth"
).split()
_NON_SECRET_KEYS = "name id user host port version date path color commit request_id file type size label url".split()
_ASSIGNMENT_TEMPLATES = (
    '<key> = "<value>"',
    "<key> = <value>",
    "<key>='<value>'",
    "<key>: <value>",
    '"<key>": "<value>",',
    "export <KEY>=<value>",
    "--<key> <value>",
    "https://example.com/<word>?<key>=<value>",
)
_SECRET_CONTEXT_TEMPLATES = (
    "Authorization: Bearer <value>",
    "<word>://<word>:<value>@example.com/<word>",
)

MAX_INJECTED = 8


def plant_secrets(text: str, seed: int) -> tuple[str, list[tuple[int, int]]]:
    """Inject up to `MAX_INJECTED` secrets and hard negatives between words. Return the text and the secret spans."""
    rng = random.Random(seed)
    words = re.findall(r"\b[a-z]{2,12}\b", text) or ["word"]

    def render_template(template: str, key: str = "") -> str:
        def expand_placeholder(match: re.Match) -> str:
            if match[2]:
                return "".join(rng.choices(_ALPHABETS[match[1]], k=int(match[2])))
            word = rng.choice(words)
            identifier = str(uuid.UUID(int=rng.getrandbits(128)))
            return {
                "word": word,
                "Word": word.title(),
                "uuid": identifier,
                "key": key,
                "KEY": key.upper(),
            }[match[1]]

        return re.sub(r"<(\w+)(?::(\d+))?>", expand_placeholder, template)

    categories = [
        (
            True,
            _SECRET_KEYS,
            _ASSIGNMENT_TEMPLATES + _SECRET_CONTEXT_TEMPLATES,
            _PASSWORD_TEMPLATES,
        ),
        (
            True,
            _SECRET_KEYS + _NON_SECRET_KEYS,
            ("<value>",) * 6 + _ASSIGNMENT_TEMPLATES + _SECRET_CONTEXT_TEMPLATES,
            _TOKEN_TEMPLATES,
        ),
        (
            False,
            _NON_SECRET_KEYS,
            ("<value>",) * 4 + _ASSIGNMENT_TEMPLATES,
            _NON_SECRET_TEMPLATES,
        ),
        (False, _SECRET_KEYS, _ASSIGNMENT_TEMPLATES, _PLACEHOLDERS),
        (
            False,
            _SECRET_KEYS,
            ("<key> <value>", "<key>, <value>", "<key>. <value>"),
            ("<word>", "<Word>"),
        ),
    ]
    segments = re.split(r"(?<=\s)(?=\S)", text + " ")
    positions = sorted(
        rng.choices(range(len(segments) + 1), k=rng.randint(0, MAX_INJECTED))
    )
    result, spans, cursor = "", [], 0
    for position in positions:
        is_secret, *choices = rng.choices(categories, [3, 2, 4, 1, 1])[0]
        key, context_template, value = map(rng.choice, choices)
        prefix, suffix = (
            render_template(part, key) for part in context_template.split("<value>")
        )
        result = result + "".join(segments[cursor:position]) + prefix
        value = render_template(value)
        if is_secret:
            spans.append((len(result), len(result) + len(value)))
        result = result + value + suffix + rng.choice(" \n")
        cursor = position
    return result + "".join(segments[cursor:]), spans
