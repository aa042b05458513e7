"""Small edge-case datasets. All names, titles and malformed lines are synthetic."""

from datetime import datetime

NULL_MARKER = "\\N"
DESK_NAME = "The Velmora Desk"

NAME_BASICS = [
    ("nm1", "Ada Vale", "1998", NULL_MARKER, "director,writer", "tt1,tt2, tt1"),
    ("nm1", "Ada Vale", "1998", NULL_MARKER, "director,writer", "tt1,tt2, tt1"),
    ("nm2", "Ada Vale", " 1998\t", "19??", " actor,,actor\u00a0", "tt2,tt404,\\N"),
    ("nm3", "ADA VALE", "+1998", "c. 1920", None, NULL_MARKER),
    ("nm4", None, "965", "", "", "tt3"),
    ("nm5", None, None, None, NULL_MARKER, None),
    ("nm6", NULL_MARKER, "9223372036854775808", "-5", "self", "tt1"),
    ("nm7", NULL_MARKER, "\u0661\u0669\u0669\u0668", "1998\u00a0", "actress", ""),
    ("nm10", "Bo Re\u0301n, Jr.", "1998.0", "\x011998", "writer", "tt10,\u2003tt4"),
    ("nm11", "...", "1998", NULL_MARKER, "producer", "tt5"),
    ("nm12", "Cy Moor", NULL_MARKER, NULL_MARKER, "actor", "tt6"),
    ("nm13", "Cy Moor", NULL_MARKER, NULL_MARKER, "actor", NULL_MARKER),
]

TITLE_BASICS = [
    ("tt1", "movie", "Salt Road", "Salt Road", 0, 2001, None, "90", "Drama,Comedy"),
    ("tt1", "movie", "Salt Road", "Salt Road", 0, 2001, None, "90", "Drama,Comedy"),
    (
        "tt2",
        "movie",
        "Salt Road",
        None,
        1,
        2001,
        "2003 ",
        " 101",
        " Drama, Drama,,Crime",
    ),
    ("tt3", "tvSeries", DESK_NAME, DESK_NAME, 0, 2006, "????", "90 min", None),
    ("tt4", "tvSeries", DESK_NAME, "x", 1, 2011, "", "25", ""),
    ("tt5", "tvSeries", DESK_NAME, "x", 2019, 2005, None, "12.5", ",Drama"),
    ("tt6", None, None, None, None, None, None, "-7", "Drama"),
    (
        "tt7",
        "movie",
        "\U0002000b\u30ab!",
        "x",
        1,
        0,
        None,
        "9223372036854775807",
        "drama",
    ),
    ("tt8", "movie", "?!", "x", 0, 1999, None, None, "Comedy"),
    ("tt10", "movie", "Night Ferry", "x", 0, 1999, None, "91", "Drama"),
]

TITLE_CREW = [
    ("tt1", "nm1,nm10, nm1,nm404", "nm1"),
    ("tt1", "nm1,nm10, nm1,nm404", "nm1"),
    ("tt2", " nm2", NULL_MARKER),
    ("tt3", None, ""),
    ("tt4", "nm4,,\\N", "nm10,nm2,nm1"),
    ("tt8", "nm11", None),
    ("tt10", "nm10,nm4", "nm12"),
    ("tt404", "nm3", "nm3"),
]

TITLE_PRINCIPALS = [
    ("tt1", 1, "nm2", "actor", NULL_MARKER, '["Smith, John","Twin"]'),
    ("tt1", 1, "nm2", "actor", NULL_MARKER, '["Smith, John","Twin"]'),
    ("tt1", 5, "nm2", "actor", None, '["Smith, John"]'),
    ("tt1", 2, "nm1", "actress", NULL_MARKER, ' ["K\\u00e8l \\"Ace\\""] '),
    ("tt1", 3, "nm1", "director", NULL_MARKER, NULL_MARKER),
    ("tt1", 4, "nm1", "writer", NULL_MARKER, NULL_MARKER),
    ("tt2", 2, "nm2", "actor", "stunts", '["Cut","of'),
    ("tt2", 1, "nm12", "actor", "", "[]"),
    ("tt2", 3, "nm4", "actress", None, None),
    ("tt3", 1, "nm404", "actor", NULL_MARKER, '["Ghost"]'),
    ("tt3", 2, "nm7", None, NULL_MARKER, "Narrator"),
    ("tt8", 1, "nm13", "Actor", NULL_MARKER, '[1,"One"]'),
    ("tt10", 1, "nm12", "actor", NULL_MARKER, '["",{"a":[2]}]'),
    ("tt404", 1, "nm6", "actor", NULL_MARKER, '["Lost"] and more'),
]

TITLE_RATINGS = [
    ("tt1", 8.0, 2_000_000),
    ("tt1", 8.0, 2_000_000),
    ("tt2", 8.0, 2_000_000),
    ("tt3", 1.0, 101),
    ("tt4", 6.1, 100),
    ("tt5", None, 500_000),
    ("tt6", 6.0, None),
    ("tt7", 10.0, 0),
    ("tt8", None, 1_500_000),
    ("tt10", 7.5, 150_000),
    ("tt404", 10.0, 3_000_000),
    ("tt404", 10.0, 3_000_000),
]

REGIONAL_FILMS = [
    (
        2001,
        "Salt Road",
        "\tVale Ada,\u00a0B. Jr\n",
        "ravi,,kesh, Ravi,56",
        "action/drama,comedy",
        "aug",
        5.0,
        334.39,
    ),
    (
        2001,
        "Salt Road",
        "\tVale Ada,\u00a0B. Jr\n",
        "ravi,,kesh, Ravi,56",
        "action/drama,comedy",
        "aug",
        5.0,
        334.39,
    ),
    (
        2001,
        "Salt Road",
        "Ada Vale,Ada Vale",
        "unknown",
        " drama ,social",
        "AUG",
        4.5,
        0.1,
    ),
    (1975, "Salt Road", "unknown", "ravi", "unknown,drama", None, None, None),
    (2002, "SALT-ROADS", "A. Vale", "mina,rao", "None", "mm", 31.0, 0.0),
    (1999, "Night Ferry", " , ", None, "Unknown", "FEB", 29.0, 12.0),
    (1999, "Night Ferry", None, "", "", "SEPT", 1.0, 7.25),
    (2000, "night ferri", "Cy Mooor", "kesh", "unknown", "FEB", 29.0, -1.0),
    (1997, "Night Ferry", None, "rao", None, " MAY", 0.0, 2.0),
    (1999, "Nihgt Ferry", "x", "x", "x", "None", 1.0, 2.0),
    (1999, "?!", "...,-", "x", "x", "APR", 31.0, 3.0),
    (1, "\U0002000c\u30ab", "x", "x", "x", "JAN", 0.4, None),
    (1582, "Old", "x", "x", "x", "OCT", 10.0, None),
    (10000, "Far", "x", "x", "x", "SEPT", 32.0, None),
    (None, None, "Ada Vale,Ada Vale", "kesh,ravi", "drama", "JAN", None, 1.0),
    (None, "Undated", None, None, None, None, None, None),
]

REGIONAL_ACTORS = [
    ("Ravi Kesh", 170),
    ("Ravi Kesh", 181),
    ("RAVI\u00a0KESH ", None),
    (None, 0),
    (" ", 160),
]
REGIONAL_ACTRESSES = [
    ("Ravi Kesh", None, None),
    ("Mina Rao", None, "None"),
    ("Mina Rao", None, "None"),
]


def march_timestamp(day: int, hour: int = 0, second: int = 0) -> datetime:
    return datetime(2024, 3, day, hour, 0, second)


RATING_FEED = [
    (1, "tt1", 7.0, 10, march_timestamp(2), march_timestamp(2, 1)),
    (1, "tt1", 7.0, 10, march_timestamp(2), march_timestamp(2, 1)),
    (2, "tt1", 7.1, None, march_timestamp(2), march_timestamp(3)),
    (3, "tt1", 2.0, 5, march_timestamp(1, 23), march_timestamp(9)),
    (4, "tt1", 9.9, 99, None, march_timestamp(9)),
    (5, "tt2", 5.0, 50, march_timestamp(1), march_timestamp(2, 0, 1)),
    (6, "tt2", None, 51, march_timestamp(10, 2), march_timestamp(10, 1)),
    (7, "tt8", 4.4, 8, march_timestamp(2), march_timestamp(2)),
    (8, "tt10", None, None, march_timestamp(3), march_timestamp(3)),
    (9, "tt404", 3.0, 3, march_timestamp(3), march_timestamp(3)),
    (10, "tt6", 1.0, 1, None, march_timestamp(3)),
]

CSV_FILES = {
    ("title_basics", "b.csv"): [
        "tconst,titleType,primaryTitle,originalTitle,isAdult,startYear,endYear,runtimeMinutes,genres",
        'tt20,movie,"Up, ""Down""",say "hi",0,+2020,\\N,"\\N","Drama,Crime"',
        "tt2,short",
        "tt21,movie,,,0,2020,,,Comedy",
        'tt1,movie,Salt Road,Salt Road,0,2001,,90,"Drama,Comedy"',
        "",
        " ",
    ],
    ("title_basics", "a.csv"): [
        "id,title Type,näme,(original),isAdult,startYear,endYear,runtimeMinutes,genres",
        "tt20,movie,Older,Older,0,2019,\\N,1,Comedy",
        'tt22,movie,"never closed,x,0,2020,\\N,1,Drama',
        'tt23,movie,"closed" early,x,0,junk,\\N,1,Drama,extra',
        "tt24,movie,x,x,0,2020,\\N,1,Drama,",
        "tt25,movie,x,x,0, 2020,\\N,1,Drama",
        "tt26,movie,x,x,9223372036854775808,2020",
        'tt4,tvSeries,The Velmora Desk,x,1,2011,"",25,""',
        ",movie,No Id",
    ],
    ("title_ratings", "r.csv"): [
        "tconst,averageRating,numVotes",
        *(
            "tt20,7.5,10",
            "tt20,7.5,11",
            "tt20,6,",
            "tt21,,3",
            "tt21,.5,3",
            "tt21,1e1,3",
            "tt1,\\N,3",
            "tt1,-2.25,4",
        ),
    ],
    ("title_principals", "p.csv"): [
        "tconst,ordering,nconst,category,job,characters",
        'tt1,1,nm1,actor,\\N,["Narrator"]',
        'tt1,1,nm1,actor,\\N,["Narrator"]',
        'tt1,,nm1,actor,,"[""A, B"",""C""]"',
        'tt1,2,nm1,actor,\\N,["A","B"]',
        "tt1,\\N,nm1,actor,\\N,\\N",
        "tconst,ordering,nconst,category,job,characters",
        "tt1,3,nm1",
    ],
    ("name_basics", "n.csv"): [
        "nconst,primaryName,birthYear,deathYear,primaryProfession,knownForTitles",
        'nm20," Di, Jr. ",\\N,,"a,b",""""',
        "nm21,Short",
        '"',
    ],
    ("regional_films", "f.csv"): [
        "Year,Title,Director,Cast,Genre,Release Month,Release Date,Highest Grosser By Year(in crores)",
        '2012, Padded ,unknown,"a,b",None,,15,334.39',
        "2012.0,x,x,x,x,JAN,1,1",
        "2012,x,x,x,x,JAN,1.,1",
        "2012,x",
    ],
    ("regional_actors", "m.csv"): ["Name,Height(in cm)"],
}

TSV_FILES = {
    ("title_basics", "t.tsv"): [
        "tconst\ttitleType\tprimaryTitle",
        'tt30\t"lone\tUp, "Down"',
        'tt30\t"lone\tUp, "Down"',
        "",
        "\t\t",
        " #a \t\\N\tcarriage\rreturn\t\u30ab,\t$0\\",
    ],
    ("title_ratings", "r.tsv"): ["tconst\taverageRating\tnumVotes"],
}


def build_line_rows(files: dict[tuple[str, str], list[str]]) -> list[tuple]:
    """Build one archive row per line from files keyed by (dataset, file name)."""
    lines = [
        (*file, line_no, text)
        for file, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


TABLES = {
    "name_basics": NAME_BASICS,
    "title_basics": TITLE_BASICS,
    "title_crew": TITLE_CREW,
    "title_principals": TITLE_PRINCIPALS,
    "title_ratings": TITLE_RATINGS,
    "regional_films": REGIONAL_FILMS,
    "regional_actors": REGIONAL_ACTORS,
    "regional_actresses": REGIONAL_ACTRESSES,
    "rating_feed": RATING_FEED,
    "csv_lines": build_line_rows(CSV_FILES),
    "tsv_lines": build_line_rows(TSV_FILES),
}
