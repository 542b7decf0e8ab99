"""Default study settings. Each can be overridden through a function parameter."""

# The season used for the train/test split, and the seasons used for backtesting and pooling.
MAIN_SEASON = 2021
OTHER_SEASONS = (2019, 2020)

# The fraction of a season's games assigned to the training split, and the seed for all randomness.
TRAIN_FRACTION = 0.7
SEED = 420

# Maximum vocabulary size, maximum tree depth, and minimum number of games per child node.
VOCABULARY_SIZE = 262_144
MAX_DEPTH = 5
MIN_GAMES = 10
