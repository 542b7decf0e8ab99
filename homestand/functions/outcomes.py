"""Validation and parsing of the raw ``vis_score`` and ``home_score`` strings."""


def is_valid_score(score: str) -> str:
    """Check that a score consists of one to nine ASCII digits, so it fits an INT. Never returns NULL."""
    return f"coalesce({score} <> '' AND octet_length({score}) <= 9 AND NOT {score} RLIKE '[^0-9]', false)"


IS_SCORABLE = f"({is_valid_score('vis_score')} AND {is_valid_score('home_score')})"
IS_UNPLAYED = "(coalesce(vis_score, '') = '' AND coalesce(home_score, '') = '')"


def runs(score: str) -> str:
    """Cast a score to INT. Safe even if the optimizer evaluates the cast before the validity check."""
    return f"try_cast({score} AS INT)"


def home_win(comparison: str = "numeric") -> str:
    """Build the label: 1 if the home team scored more, otherwise 0, including ties.

    ``"numeric"`` returns NULL unless both scores are valid. ``"lexical"`` compares the raw strings without
    validation, so it labels a 10-9 home win as a loss; it reproduces labels generated without parsing the scores.
    """
    if comparison == "numeric":
        return f"IF({IS_SCORABLE}, CAST({runs('home_score')} > {runs('vis_score')} AS INT), NULL)"
    if comparison == "lexical":
        return "CAST(coalesce(home_score, '') > coalesce(vis_score, '') AS INT)"
    raise ValueError(f"compare must be 'numeric' or 'lexical', not {comparison!r}")
