"""Unoptimised reference implementations of name normalisation and edit distance."""

import unicodedata


def normalize_name(name):
    decomposed = unicodedata.normalize("NFD", name)
    unaccented = "".join(char for char in decomposed if not unicodedata.combining(char))
    return " ".join(word for word in unaccented.upper().split(" ") if word)


def edit_distance(a, b):
    prev_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        row = [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
        prev_row = row
    return prev_row[-1]
