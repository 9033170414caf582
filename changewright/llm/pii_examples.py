"""Made-up sentences with labelled personal data, to train a tagger where no labels exist.

Every name, number and address here is drawn at random. Decoys look like personal data but are
none, and teach the tagger what to leave alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from random import Random
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from changewright.llm.pii_patterns import passes_luhn
from changewright.llm.pii_segments import GIVEN_NAMES, Dictionary
from changewright.llm.workers import prepare_workers

# Template placeholders: # digit, % non-zero digit, ¤ integer below 256, & uppercase letter,
# ? hex string, ! uppercase alphanumeric string, ~ word, * capitalized common word, ^ proper noun,
# § given name.
_NAME_TEMPLATES = (
    "§ ^|§ ^|§ ^|§ ^|§ ^|§ &. ^|§ § ^|§ ^-^|§-§ ^|^ ^|§ van ^|§ de ^|§ O'^|§ Mc^"
)
_STREET_SUFFIXES = "Street St Road Rd Avenue Ave Lane Drive Boulevard Blvd Way Court Place Terrace".split()
_ADDRESS_TEMPLATES = (
    "% ^",
    "%# ^",
    "%## *",
    "%# *",
    "%## * ^",
    "%### ^",
    "%## ^",
    "%#& ^",
    "%### * *",
)
_EMAIL_LOCAL_TEMPLATES = ("~", "~.~", "~.%#", "~_~%#", "~+~", "§.^", "~%")
_EMAIL_DOMAIN_TEMPLATES = (
    "@~.com|@~.org|@~%.~.com|@mail.~.net|@~-~.~|@~.~.~| at ~ dot com| at ~ dot org"
    "| at ~ dot ~ dot edu| [at] ~ [dot] net|(at)~(dot)com| AT ~ DOT com"
).split("|")
_PHONE_TEMPLATES = (
    "+% (%##) ###-####|+%# %## ### ####|+%# %# #### ####|+%##########|+%-%##-###-####|0%## #######"
    "|(%##) ###-####|%##-###-####|%##.###.####|1-%##-###-####|0%# #### ####|0% ## ## ## ##"
    "|+%# % ## ## ## ##|0%### ######|(0%#) ### ####|0%#/#######"
)
_CARD_TEMPLATES = (
    "###############",
    "### #### #### ####",
    "###-####-####-####",
    "### ###### #####",
)
_IBAN_TEMPLATES = (
    "&&## #### #### #### #### ##|&&## &&&& #### #### #### ##|&&####################"
    "|&&## #### #### #### #### #### ###|&&## &&&& #### #### ##"
)
# Each entry is (entity kind, value templates, context templates).
_ENTITY_TEMPLATES = (
    (
        "email",
        "|".join(
            local_part + domain
            for local_part in _EMAIL_LOCAL_TEMPLATES
            for domain in _EMAIL_DOMAIN_TEMPLATES
        ),
        "{}|{}|{}|email {}|mail: {}|Contact {}|<{}>|write to {}|at {}|({})",
    ),
    ("ip", "¤.¤.¤.¤", "{}|{}|{}|ip {}|host: {}|from {}|{}:%###|[{}]"),
    ("card", "", "{}|{}|{}|card {}|Visa: {}|card number {}"),
    (
        "phone",
        _PHONE_TEMPLATES,
        "{}|{}|{}|call {}|Tel: {}|phone {}|fax {}|mobile: {}|on {}|at {}|Tel. {}",
    ),
    ("ssn", "###-##-####", "{}|SSN {}|ssn: {}|security number {}|is {}"),
    ("iban", _IBAN_TEMPLATES, "{}|IBAN {}|IBAN: {}|account {}|to {}"),
    (
        "address",
        "|".join(
            f"{prefix} {suffix}"
            for prefix in _ADDRESS_TEMPLATES
            for suffix in _STREET_SUFFIXES
        ),
        "{}|{}|at {}|lives at {}|to {}|Address: {}|{}, ^|\n{}\n^, && #####",
    ),
    (
        "person",
        f"{_NAME_TEMPLATES}|&. ^|^|^|^|^|^|^|^|^|*",
        "Mr. {}|Mrs. {}|Ms {}|Ms. {}|Mr {}|Miss {}|Dr. {}|DR. {}|Dr {}|Prof. {}|Herr {}|Mme {}",
    ),
    (
        "person",
        f"{_NAME_TEMPLATES}|&. ^|§|§|§|§|§",
        "Dear {},|Hi {},|Hello {}|Regards, {}|Sincerely,\n{}|Thanks, {}|Name: {}|my name is {}"
        "|patient {}|Contact {}|From: {}|To: {}|Cc: {}|Author: {}|son {}|daughter {}|friend {}",
    ),
    (
        "person",
        _NAME_TEMPLATES,
        "{}|{}|{}|by {}|with {}|and {}|for {}|to {}|of {}|from {}|{} was|{} said|{} has|{} is"
        "|{}'s|{}, %#,|{}, who|said {}|\n{}\n|. {} ~|. * {} ~|({})|{} and|. {} was|\n{} had"
        "|\n{} ~|. {} will",
    ),
)
_NUMBER_NEGATIVES = (
    "%.#|%.#.|version %.#.#|^ License, Version %.#|version %.|&& &&-&& %.#.|v%.#.%#.###|%##|%|%#"
    "|19##|20##-0%-1#|1#/0%/20##|1#:3#:4#|$%,###.##|%,###,###|ISBN 978-#-###-#####-#|%#.0%.19##"
    "|order %#########|id %##-##|page %#-%##|3##.4##.%#.%|%.#.#.#.#|@~|~ @ %#|a dot in the ~"
    "|the dot com ~|%# * *|%# ~ ~|invoice %###-####|%#########|%####|%.######|%# %# %# %#|~=?"
    '|~ = "?"|?|&&&&!|~%#|In 19## * Street|in 20## ^ Road|since 19## ^ Avenue|%# ^ 20##|19##-20##'
    "|20##-0%-1# 1#:3#:4#|version %.#.#.%#|~.~.com|https://~.org/~/%#|&&-####-###|~ at ~"
)
_NAME_NEGATIVES = (
    "* *|* *|* * *|* * * *|^|^|* ^|^ *|the ^ *|the * ^ *|the ^ ^ *|in ^|in ^ ^|in * ^|near ^ ^"
    "|^ ^ Inc|^ Ltd|^ University|University of ^|^, ^ and ^|&&& *|&&& * * *|on ^|* of *|\n* * *\n"
    "|Dear *,|Dear * *,|Dear Sir|Hi *|Hello *|Contact *|Contact * *|Contact us|Thanks, ~|Name: ~"
    "|From: * *|To: *|name of the ~|the patient is ~|Miss the ~|the ^ River|Lake ^|San ^|^ City"
    "|~. ^. ^ ~|~. *. ^ ~|~. &. ^ ~|~. ^. ^. ^|~. &. &. ^|~.\n^. ^|~. ^ de. ^ ~"
)
_FILLER_TEMPLATES = "~ |" * 14 + "a |~, |~, |~. ~ |~. ~ |~. ^ ~ "
# These templates are repeated in long runs, either resampled each time or with one fixed value.
_WORD_RUN_TEMPLATES = ("^", "^", "^", "*", "~", "&.", "&&&&")
_TABLE_CELL_TEMPLATES = (
    "#|%#|%##|%###|####|###|%####|%#####|%########|#.##|%#.#|%##.###|-%#.#|¤|20##-0%-1#|%,###"
).split("|")


def generate_examples(
    spark: SparkSession,
    count: int,
    dictionary: Dictionary = Dictionary(),
    seed: int = 0,
) -> DataFrame:
    """Generate `count` rows of `text` and `spans` in the schema `pii.train_tagger` expects."""
    prepare_workers(spark)
    dictionary_bc = spark.sparkContext.broadcast(dictionary)
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    )

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            generators = (
                ExampleGenerator(f"{seed}-{n}", dictionary_bc.value)
                for n in batch["id"].to_pylist()
            )
            texts, spans = zip(*(generator.example() for generator in generators))
            yield pa.record_batch(
                {"text": texts, "spans": pa.array(spans, pa.list_(span_type))}
            )

    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    return spark.range(count).mapInArrow(generate_batches, schema)


class ExampleGenerator:
    """Generate one example. Some use mostly out-of-vocabulary words to simulate other languages."""

    def __init__(self, seed: str, dictionary: Dictionary):
        self._random = rng = Random(seed)
        self._foreign = rng.choice([0.05, 0.05, 0.7])
        self._makers = {
            "#": lambda: rng.choice(digits),
            "%": lambda: rng.choice(digits[1:]),
            "¤": lambda: str(rng.randrange(rng.choice([10, 256, 256]))),
            "&": lambda: rng.choice(ascii_uppercase),
            "?": lambda: "".join(
                rng.choices("0123456789abcdef", k=rng.randint(12, 40))
            ),
            "!": lambda: "".join(rng.choices(ascii_uppercase + digits, k=16)),
            "~": lambda: self._word(dictionary.ordinary, self._foreign, by_rank=True),
            "*": lambda: self._word(
                dictionary.ordinary, 0, by_rank=rng.random() < 0.3
            ).title(),
            "^": lambda: self._word(dictionary.proper, 0.4).title(),
            "§": lambda: self._word(
                rng.choice([GIVEN_NAMES, dictionary.proper]), 0.25
            ).title(),
        }

    def example(self) -> tuple[str, list[tuple[str, int, int]]]:
        """A sentence or two, and kind, start and end of the personal data in it."""
        rng, spans = self._random, []
        text = self._prose().capitalize() if rng.random() < 0.8 else ""
        for remaining in reversed(range(rng.randint(1, 3))):
            if rng.random() < 0.5:
                text += self._decoy()
            else:
                kind, templates, contexts = rng.choice(
                    [*_ENTITY_TEMPLATES, _ENTITY_TEMPLATES[-1]]
                )
                prefix, suffix = map(
                    self._fill, rng.choice(contexts.split("|")).split("{}")
                )
                prefix = prefix if text else prefix.lstrip(". \n")
                value = self._one_of(templates) if templates else self._card(valid=True)
                spans.append((kind, len(text + prefix), len(text + prefix + value)))
                text += prefix + value + suffix
            separator = self._one_of(", |. |.\n|\n| ~ | ~ " + "| " * text[-1].isdigit())
            filler = self._prose()
            if remaining or rng.random() < 0.9:
                text += separator + (
                    filler.capitalize() if separator[0] in ".\n" else filler
                )
        return text, spans

    def _word(
        self, words: tuple[str, ...], oov_rate: float, by_rank: bool = False
    ) -> str:
        rng = self._random
        if not words or rng.random() < oov_rate:
            return "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9)))
        return (
            words[int(len(words) ** rng.random()) - 1] if by_rank else rng.choice(words)
        )

    def _fill(self, template: str) -> str:
        return "".join(
            self._makers[char]() if char in self._makers else char for char in template
        )

    def _one_of(self, templates: str) -> str:
        return self._fill(self._random.choice(templates.split("|")))

    def _prose(self) -> str:
        text = "".join(
            self._one_of(_FILLER_TEMPLATES) for _ in range(self._random.randint(0, 6))
        )
        first, *sentences = text.split(". ")
        return ". ".join([first, *map(str.capitalize, sentences)])

    def _card(self, valid: bool) -> str:
        template = self._random.choice("34456") + self._random.choice(_CARD_TEMPLATES)
        while True:
            number = self._fill(template)
            if passes_luhn("".join(filter(str.isdigit, number))) == valid:
                return number

    def _decoy(self) -> str:
        rng, draw = self._random, self._random.random()
        if draw < 0.15:
            cell_templates = "|".join(
                rng.sample(_TABLE_CELL_TEMPLATES, rng.randint(1, 4))
            )
            separator = rng.choice([" ", " ", " ", "\t", ", ", ",", " | ", "\n", ";"])
            return separator.join(
                self._one_of(cell_templates) for _ in range(rng.randint(5, 16))
            )
        if draw < 0.22:
            return self._card(valid=False)
        if draw < 0.28:
            template = rng.choice(_WORD_RUN_TEMPLATES)
            repeated_item = rng.choice([template, self._fill(template)])
            return self._fill(" ".join([repeated_item] * rng.randint(5, 18)))
        return self._one_of(_NUMBER_NEGATIVES if draw < 0.6 else _NAME_NEGATIVES)
