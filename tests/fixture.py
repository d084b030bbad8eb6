"""A small hand-made catalogue whose results are worked out by hand.

Titles t1..t9 and people n1..n9 are made up for the tests. The mean vote
count over the eligible ratings is 14000 / 7 = 2000; a mean over movies alone
would be 1125, so the expected scores tell the two apart.
"""

from tests.conftest import make_df

TITLES = [
    # tconst, titleType, primaryTitle, originalTitle
    ("t1", "movie", "Alpha", "Alfa"),       # clear winner
    ("t2", "movie", "Beta", "Beta"),        # ties with t8
    ("t3", "movie", "Gamma", "Gamma"),      # exactly on the vote threshold
    ("t4", "series", "Delta", "Delta"),     # not ranked, but counts in the mean
    ("t5", "movie", "Epsilon", "Epsilon"),  # one vote short
    ("t6", "movie", "Zeta", "Zeta"),        # no rating row
    ("t7", "Movie", "Eta", "Eta"),          # type match is case-sensitive
    ("t8", "movie", "Theta", "Theta"),      # ties with t2, has no alternate title
]

RATINGS = [
    # tconst, averageRating, numVotes
    ("t1", "8.0", "2000"),   # would be lost if votes compared as text with '500'
    ("t2", "9.0", "1000"),
    ("t3", "6.0", "500"),
    ("t4", "9.5", "8000"),   # in the mean only
    ("t5", "10.0", "499"),   # dropped from ranking and mean
    ("t7", "7.0", "1000"),   # in the mean only
    ("t8", "9.0", "1000"),
    ("t9", "5.0", "500"),    # no title row, still in the mean
]

AKAS = [
    # titleId, title
    ("t1", "Alpha"), ("t1", "Alpha"), ("t1", "alpha"), ("t1", "Alfa"), ("t1", None),
    ("t2", None), ("t3", "Gamma"), ("t4", "Delta"),
]

CREDITS = [
    # tconst, nconst, category
    ("t1", "n1", "actor"), ("t1", "n1", "director"), ("t1", "n2", "actress"),
    ("t1", "n3", "producer"), ("t1", "n4", "writer"), ("t2", "n1", "actor"),
    ("t2", "n9", "actor"), ("t3", "n4", "writer"), ("t4", "n2", "actress"),
    ("t8", "n5", "director"),
]

NAMES = [("n1", "Ari"), ("n2", "Bo"), ("n3", "Bo"), ("n4", "Cy"), ("n5", None)]

EXPECTED_TOP = [
    ("t1", "Alpha", "Alfa", 8.0),
    ("t2", "Beta", "Beta", 4.5),
    ("t8", "Theta", "Theta", 4.5),
    ("t3", "Gamma", "Gamma", 1.5),
]


def catalogue(spark):
    return {
        "title_basic": make_df(spark, TITLES, ["tconst", "titleType", "primaryTitle", "originalTitle"]),
        "title_rating": make_df(spark, RATINGS, ["tconst", "averageRating", "numVotes"]),
        "title_akas": make_df(spark, AKAS, ["titleId", "title"]),
        "title_principal": make_df(spark, CREDITS, ["tconst", "nconst", "category"]),
        "name_basic": make_df(spark, NAMES, ["nconst", "primaryName"]),
    }
