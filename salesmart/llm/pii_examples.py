"""Generated texts with marked personal data, to train and test the recogniser.

``#`` in a pattern is any digit. Each text is a lead, a value and a tail. The same formats
occur with leads that speak of a person and with leads that speak of something else, so
what decides between them is the context.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

PHONES = ["0## #### ####", "0### ######", "(0##) ### ####", "(###) ###-####", "###-###-####", "###.###.####", "0### / ######", "00## ### ######", "0# ## ## ## ##", "##########", "### ### ###"]
CARDS = ["#### #### #### ####", "####-####-####-####", "################", "####.####.####.####", "####  ####  ####  ####", "#### ###### #####"]
ADDRESSES = ["{n} at {d} dot {t}", "{n} [at] {d} [dot] {t}", "{n}(at){d}.{t}", "{n} @ {d}.{t}", "{n} {{at}} {d}.{t}", "{n}[at]{d}.{t}"]
HOSTS = ["##[.]##[.]##[.]##", "1##[.]##.1##[.]1##", "1##(.)1##(.)##(.)#", "2001:db8:#:##::#", "fe80:0:0:0:#a#:b#:##c#:#"]

PERSONAL = {
    "phone": ["call me on ", "phone: ", "Tel. ", "my mobile is ", "fax ", "Telefon: ", "ring ", "you can reach her at tel ", "WhatsApp ", "teléfono "],
    "card": ["card number ", "my credit card is ", "Visa: ", "charged to card ", "Kreditkarte ", "carte "],
    "email": ["write to ", "mail ", "email: ", "contact ", "send it to ", "correo: "],
    "ip": ["login from ", "server ", "ip ", "client address ", "host "],
}
OTHER = {
    "phone": ["order ", "invoice no. ", "ref. ", "item ", "tracking ", "serial ", "ticket ", "about ", "page ", "a total of ", "", "", "", "und ", "the "],
    "card": ["order ", "invoice ", "tracking number ", "serial ", "ISBN ", "EAN ", "", "", "", "of the ", "part "],
    "email": ["looked ", "we met ", "available ", "read more ", "see it "],
    "ip": ["at ", "the time was ", "a ratio of ", "score ", "version ", ""],
}
PLACES = ["at {d}.{t}", "at www.{d}.{t}", "at shop.{d}.{t}"]
NUMBERS = ["20##-0#-1#", "1#.0#.20##", "20##-0#-1# 1#:##", "###.###.###", "# ### ###", "###-####-##", "978-#-##-######-#", "19##-20##", "##:##:##", "1#:##:##", "#:#:#"]
NAMES, DOMAINS, ENDINGS = "anna.k j_smith info.mueller maria77 leo.martin t.o.brien".split(), "example mailbox northwind acme-post".split(), "com org net de fr".split()
TAILS = ["", ".", ", thanks", " today", " and more", ")", "\n", " kg", " %", " euros"]
WORDS = "the lake was calm that evening and nobody spoke of it while rain fell on old roofs near town".split()


def _fill(rng: random.Random, pattern: str) -> str:
    filled = "".join(str(rng.randrange(10)) if c == "#" else c for c in pattern)
    return filled.replace("{n}", rng.choice(NAMES)).replace("{d}", rng.choice(DOMAINS)).replace("{t}", rng.choice(ENDINGS)).replace("{{", "{").replace("}}", "}")


def labelled_texts(count: int, seed: int = 17) -> Iterator[tuple[str, set[tuple[int, str, int]]]]:
    """``count`` texts, each with the (start, kind, end) of its personal data; half of them hold none."""
    rng = random.Random(seed)
    formats = {"phone": PHONES, "card": CARDS, "email": ADDRESSES, "ip": HOSTS}
    for number in range(count):
        kind = rng.choice(list(formats))
        prose = " ".join(rng.choices(WORDS, k=rng.randrange(12)))
        if number % 2:
            lead, value, tail = rng.choice(PERSONAL[kind]), _fill(rng, rng.choice(formats[kind])), rng.choice(TAILS[:7])
        else:
            others = {"phone": PHONES + NUMBERS, "card": CARDS, "email": PLACES, "ip": NUMBERS[-3:]}
            lead, value, tail = rng.choice(OTHER[kind]), _fill(rng, rng.choice(others[kind])), rng.choice(TAILS)
        before = f"{prose}{rng.choice([' ', '. ', chr(10)])}{lead}" if prose else lead
        yield f"{before}{value}{tail} {' '.join(rng.choices(WORDS, k=4))}", {(len(before), kind, len(before) + len(value))} if number % 2 else set()
