"""Generate counterfactual sentences by swapping identity terms."""

import re
from collections.abc import Iterator, Sequence

# Identity terms, grouped so that the terms in each tuple are interchangeable in a sentence.
IDENTITY_GROUPS = (
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("transgender", "trans", "nonbinary", "cisgender", "female", "male"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "hispanic", "latino", "arab", "indigenous"),
    ("african", "american", "european", "chinese", "indian", "mexican", "canadian"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)


class IdentityTermSwapper:
    def __init__(self, groups: Sequence[Sequence[str]] = IDENTITY_GROUPS) -> None:
        self._others = {
            term: [other for other in group if other != term]
            for group in groups
            for term in group
        }
        self.terms = sorted(self._others)

    def pairs(self, text: str) -> Iterator[tuple[str, str, float]]:
        """Yield ``(sentence, counterfactual, weight)`` for every identity term swap in each sentence.

        The weights of one term's replacements sum to 1.
        """
        for sentence in re.split(r"[.!?\n]+", text.lower()):
            words = re.findall(r"[^\W_]+", sentence)
            for term in sorted(self._others.keys() & words):
                for replacement in self._others[term]:
                    swapped = (replacement if word == term else word for word in words)
                    yield " ".join(words), " ".join(swapped), 1 / len(
                        self._others[term]
                    )
