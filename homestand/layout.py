"""Field layout of a season log record. Positions are 1-based."""

from dataclasses import dataclass

VISITOR = "V"
HOME = "H"
NEUTRAL = ""

SCORE_COLUMNS = ("vis_score", "home_score")


@dataclass(frozen=True)
class Attribute:
    """A categorical feature that is known before the game starts.

    ``side`` is appended to the value to form its token, so a player has different tokens at home
    and away. ``group`` is the feature group.
    """

    name: str
    position: int
    side: str
    group: str


@dataclass(frozen=True)
class Layout:
    """The fields to extract from a log. Values at ``id_positions`` are joined with ``-`` to form the game id."""

    attributes: tuple[Attribute, ...]
    id_positions: tuple[int, ...]
    vis_score_position: int
    home_score_position: int

    @property
    def attribute_names(self) -> list[str]:
        return [attribute.name for attribute in self.attributes]

    @property
    def positions(self) -> dict[str, int]:
        """The positions of all attributes and both scores, keyed by column name."""
        return {attribute.name: attribute.position for attribute in self.attributes} | {
            "vis_score": self.vis_score_position,
            "home_score": self.home_score_position,
        }

    @property
    def min_fields(self) -> int:
        """The minimum number of fields a line needs to cover every declared position."""
        return max(*self.positions.values(), *self.id_positions)


def _batting_order_attributes(
    prefix: str, first_position: int, side: str
) -> list[Attribute]:
    """Build attributes for the nine batters. Each batter spans three fields: id, name and fielding position."""
    return [
        Attribute(f"{prefix}_bat_{i + 1}", first_position + 3 * i, side, "batters")
        for i in range(9)
    ]


# The positions and token suffixes of the standard 161-field game log.
GAME_LOG = Layout(
    attributes=(
        Attribute("day_of_week", 3, NEUTRAL, "calendar"),
        Attribute("vis_team", 4, VISITOR, "teams"),
        Attribute("vis_league", 5, VISITOR, "leagues"),
        Attribute("home_team", 7, HOME, "teams"),
        Attribute("home_league", 8, HOME, "leagues"),
        Attribute("day_night", 13, NEUTRAL, "calendar"),
        Attribute("park_id", 17, NEUTRAL, "park"),
        Attribute("ump_home", 78, NEUTRAL, "umpires"),
        Attribute("ump_1b", 80, NEUTRAL, "umpires"),
        Attribute("ump_2b", 82, NEUTRAL, "umpires"),
        Attribute("ump_3b", 84, NEUTRAL, "umpires"),
        Attribute("vis_manager", 90, VISITOR, "managers"),
        Attribute("home_manager", 92, HOME, "managers"),
        Attribute("vis_pitcher", 102, VISITOR, "pitchers"),
        Attribute("home_pitcher", 104, HOME, "pitchers"),
        *_batting_order_attributes("vis", 106, VISITOR),
        *_batting_order_attributes("home", 133, HOME),
    ),
    id_positions=(2,),
    vis_score_position=10,
    home_score_position=11,
)
