"""Generate training examples without manual labels by inserting synthetic PII and hard negatives into corpus text.

Each entity has one mention that is identifiable by a cue or its format, and may be repeated without either. Hard
negatives have the same formats and repetition but no identifying mention, so only the skip edges can distinguish
repeated PII mentions from them.
"""

import random
import string
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

from tillhouse.llm.pii.patterns import Span, passes_luhn

# (prefix, value, label)
Mention = tuple[str, str, str]

_NAME_CUES = (
    *(
        "Mr. ",
        "Mrs. ",
        "Ms. ",
        "Dr. ",
        "Dr ",
        "Prof. ",
        "Mme ",
        "Sra. ",
        "Dear ",
        "dear ",
        "Herr ",
        "Frau ",
    ),
    *("Name: ", "my name is ", "named ", "Regards, ", "Sincerely,\n"),
)
_PHONE_CUES = (
    "tel: ",
    "Tel. ",
    "phone ",
    "Phone: ",
    "call ",
    "call me ",
    "phone number ",
    "mobile is ",
)
_CARD_CUES = ("card ", "Visa: ", "card number ")
_NEUTRAL_PREFIXES = (
    "",
    "",
    "",
    "it is ",
    "the ",
    "for me ",
    "order number ",
    "version ",
    "see: ",
    "well, ",
    "end. ",
    "end.\n",
)
_FALSE_CUES = ("dear. ", "its name. ", "a call. ", "the card ", "that is. ", "dear.\n")
_DEFAULT_BACKGROUND_TEXT = "The shop opens at nine. It sells tea, and on some days bread. The queue is short. Few wait long."


def generate_synthetic_examples(
    background_texts: Sequence[str], count: int, seed: int = 0
) -> Iterator[tuple[bytes, list[Span]]]:
    """Yield ``count`` texts with their spans as byte offsets, cycling through the background texts as needed."""
    rng = random.Random(seed)
    for background_text in islice(
        cycle([*background_texts, _DEFAULT_BACKGROUND_TEXT]), count
    ):
        generators = [
            _name_mentions,
            _hard_negative_mentions,
            *rng.sample(
                [
                    _name_mentions,
                    _hard_negative_mentions,
                    _phone_mentions,
                    _card_mentions,
                    _email_mentions,
                    _ip_mentions,
                ],
                3,
            ),
        ]
        segments = [("", word, "other") for word in background_text.split(" ")]
        for generate_mentions in generators:
            mentions = generate_mentions(rng)
            if rng.random() < 0.25:
                rng.shuffle(mentions)
            positions = sorted(rng.randrange(len(segments) + 1) for _ in mentions)
            for num_inserted, (position, mention) in enumerate(
                zip(positions, mentions)
            ):
                segments.insert(position + num_inserted, mention)
        text, spans = bytearray(), []
        for prefix, value, label in segments:
            text += prefix.encode()
            if label != "other":
                spans.append(Span(label, len(text), len(text) + len(value.encode())))
            text += f"{value} ".encode()
        yield bytes(text), spans


def _random_letters(chance: random.Random) -> str:
    return "".join(chance.choices(string.ascii_lowercase, k=chance.randint(4, 9)))


def _random_digits(chance: random.Random, count: int) -> str:
    return "".join(chance.choices(string.digits, k=count))


def _repeat_mentions(
    chance: random.Random, variants: Sequence[str], label: str
) -> list[Mention]:
    return [
        (chance.choice(_NEUTRAL_PREFIXES), chance.choice(variants), label)
        for _ in range(chance.choice([0, 1, 1, 2, 3, 9]))
    ]


def _name_variants(chance: random.Random) -> list[str]:
    first_name = _random_letters(chance).title()
    last_name = _random_letters(chance).title()
    return [f"{first_name} {last_name}", last_name, last_name, last_name.upper()]


def _phone_variants(chance: random.Random) -> list[str]:
    area = _random_digits(chance, 3)
    exchange = _random_digits(chance, 3)
    line = _random_digits(chance, 4)
    local = f"{exchange}-{line}"
    return [
        f"({area}) {local}",
        f"{area}-{local}",
        f"{area}.{exchange}.{line}",
        area + exchange + line,
        local,
    ]


def _random_username(chance: random.Random) -> str:
    return (
        _random_letters(chance)
        + chance.choice(["", ".", "_"])
        + _random_digits(chance, chance.randint(1, 4))
    )


def _name_mentions(chance: random.Random) -> list[Mention]:
    variants = _name_variants(chance)[chance.randrange(2) :]
    return [
        (chance.choice(_NAME_CUES), variants[0], "name"),
        *_repeat_mentions(chance, variants, "name"),
    ]


def _phone_mentions(chance: random.Random) -> list[Mention]:
    variants = _phone_variants(chance)
    first_mention = chance.choice(
        [
            ("", f"+1 {chance.choice(variants[:4])}"),
            (chance.choice(_PHONE_CUES), chance.choice(variants)),
        ]
    )
    return [(*first_mention, "phone"), *_repeat_mentions(chance, variants, "phone")]


def _card_mentions(chance: random.Random) -> list[Mention]:
    payload = _random_digits(chance, 15)
    number = next(
        payload + digit
        for digit in string.digits
        if passes_luhn((payload + digit).encode())
    )
    variants = [
        _random_digits(chance, 4) + number[4:],
        ".".join(number[i : i + 4] for i in range(0, 16, 4)),
    ]
    first_mention = chance.choice(
        [("", number), (chance.choice(_CARD_CUES), variants[0])]
    )
    return [(*first_mention, "card"), *_repeat_mentions(chance, variants, "card")]


def _email_mentions(chance: random.Random) -> list[Mention]:
    username = _random_username(chance)
    first_mention = chance.choice(
        [
            ("", f"{username}@example.com"),
            ("", f"{username}@example.org"),
            ("login: ", username),
        ]
    )
    return [
        (*first_mention, "email"),
        *_repeat_mentions(chance, [username, f"{username}@home"], "email"),
    ]


def _ip_mentions(chance: random.Random) -> list[Mention]:
    octets = [str(chance.randint(10, 255)) for _ in range(4)]
    return [
        ("", ".".join(octets), "ip"),
        *_repeat_mentions(chance, ["-".join(["ip", *octets])], "ip"),
    ]


def _hard_negative_mentions(chance: random.Random) -> list[Mention]:
    numbers = [
        _phone_variants(chance),
        [_random_digits(chance, chance.randint(1, 20))],
        [_random_digits(chance, 16)],
        [_random_username(chance)],
    ]
    numbers += [
        [f"{chance.getrandbits(chance.randint(16, 160)):x}"],
        [f"{_random_digits(chance, 1)}.{_random_digits(chance, 1)}"],
    ]
    numbers += [
        [".".join(str(chance.randint(256, 999)) for _ in range(chance.randint(2, 5)))]
    ]
    headline = " ".join(_random_letters(chance) for _ in range(chance.randint(1, 6)))
    variant_groups = [
        _name_variants(chance),
        [headline.title(), headline.upper()],
        *chance.sample(numbers, 3),
    ]
    false_cue_mention = (
        chance.choice(_FALSE_CUES),
        _random_letters(chance).title(),
        "other",
    )
    return [
        false_cue_mention,
        *(
            mention
            for variants in variant_groups
            for mention in _repeat_mentions(chance, variants, "other")
        ),
    ]
