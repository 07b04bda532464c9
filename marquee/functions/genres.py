"""The fixed genre vocabulary of the revenue model and its flag column names."""

from __future__ import annotations

# The 22 genres the model encodes, in model-column order.
GENRES = [
    "Action", "Biography", "Thriller", "Crime", "Drama", "Adventure", "Romance",
    "Western", "Documentary", "Musical", "Film-Noir", "Fantasy", "Mystery", "Sport",
    "History", "War", "Horror", "Family", "Music", "Sci-Fi", "Animation", "Comedy",
]


def genre_column(name: str) -> str:
    """Flag column for a genre: ``genre_`` plus the lower-cased name, '-' as '_'."""
    return "genre_" + name.lower().replace("-", "_")


GENRE_COLUMNS = [genre_column(g) for g in GENRES]
