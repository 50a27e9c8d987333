"""PII detection and redaction using regex patterns and a skip-chain conditional random field (CRF).

The patterns match well-formed email addresses, IP addresses, card numbers and phone numbers. The CRF detects what
they miss: names and malformed numbers that follow a cue such as "Dr." or "tel:", and every other mention of the same
name, number or email username in the document, at any distance and even without a cue of its own.
"""

from tillhouse.llm.pii.jobs import find_personal_data, redact, train_tagger
from tillhouse.llm.pii.patterns import Span
from tillhouse.llm.pii.tagger import Tagger

__all__ = ["Span", "Tagger", "find_personal_data", "redact", "train_tagger"]
