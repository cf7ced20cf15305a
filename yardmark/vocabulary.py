"""Domain constants shared by feeds and reports. Values are always compared by exact match."""

# Player positions, and the report filter value that selects all of them.
OFFENSIVE_POSITIONS = ("QB", "RB", "WR", "TE")
POSITIONS = (*OFFENSIVE_POSITIONS, "K", "DEF")
ALL_POSITIONS = "All"

# Last week of the regular season.
LAST_WEEK = 17

# Game statuses on an injury report, most severe first, and the default value for a missing field.
GAME_STATUSES = ("Out", "Doubtful", "Questionable", "Probable")
UNKNOWN = "Unknown"

# The projection sources that reports show side by side.
PROJECTION_SOURCES = ("espn", "yahoo", "sleeper")

# Message topics.
STATS_TOPIC = "player-stats"
INJURIES_TOPIC = "player-injuries"
GAME_EVENTS_TOPIC = "game-events"
TRANSACTIONS_TOPIC = "fantasy-transactions"
PROJECTIONS_TOPIC = "projections-updates"
