"""Fallback parser for potentially valid JSON bodies that Spark's parser rejects.

Spark limits nesting depth and the length of numbers and keys, and rejects duplicate keys unless the session
is configured to allow them. One such record must not fail the whole file, so this parser validates the body
without those limits and reserializes each element to fit within them. Loaded columns are unaffected:
numbers are read at no more than double precision, and deeply nested values and long keys are never loaded.
"""

import json
import re

_MAX_DEPTH = 100
_MAX_NUMBER_LENGTH = 500

_TOKEN = re.compile(
    r"""[ \t\r\n]*+(
        [][{},:] | true | false | null
        | "(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"
        | -?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?
        | \Z
    )""",
    re.VERBOSE,
)


class _TokenStream:
    """JSON tokenizer with one token of lookahead. An empty token marks the end of input."""

    def __init__(self, text: str):
        self._text, self._end, self.next = text, 0, ""
        self.take()

    def take(self, *expected_first_chars: str) -> str:
        token = self.next
        match = _TOKEN.match(self._text, self._end)
        if (
            match is None
            or expected_first_chars
            and token[:1] not in expected_first_chars
        ):
            raise ValueError("not JSON")
        self.next, self._end = match[1], match.end()
        return token

    def take_key(self) -> str:
        key = json.dumps(json.loads(self.take('"'))[:_MAX_NUMBER_LENGTH])
        return key + self.take(":")


def _shorten_scalar(token: str) -> str:
    return (
        token
        if len(token) <= _MAX_NUMBER_LENGTH or token[0] == '"'
        else repr(float(token)).replace("inf", "1e999")
    )


def _parse_elements(tokens: _TokenStream) -> list[str] | None:
    """Return a JSON array's elements, or None for any other value. Uses an explicit stack to avoid recursion."""
    stack, closing_token, members, key = [], "", {}, 0
    while True:
        value = _shorten_scalar(tokens.take(*'[{"-0123456789tfn'))
        elements = None
        is_container_start = value in ("[", "{")
        if is_container_start:
            stack.append((closing_token, members, key))
            closing_token = "]" if value == "[" else "}"
            members = {}
        else:
            members[key] = value
        while tokens.next == closing_token:
            if not stack:
                return elements
            tokens.take()
            elements = list(members.values()) if closing_token == "]" else None
            contents = ",".join(
                map("".join, members.items()) if elements is None else elements
            )
            value = f"{'[{'[elements is None]}{contents if len(stack) <= _MAX_DEPTH else ''}{closing_token}"
            closing_token, members, key = stack.pop()
            members[key], is_container_start = value, False
        if not is_container_start:
            tokens.take("," if stack else "")
        key = tokens.take_key() if closing_token == "}" else len(members)


def reparse_json(body: str) -> tuple[bool, list[str] | None]:
    """Return whether ``body`` is exactly one standard JSON value and, for an array, its elements as JSON text."""
    try:
        return True, _parse_elements(_TokenStream(body))
    except ValueError:
        return False, None
