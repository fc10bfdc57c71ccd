"""Default word lists. Operators that use one accept a custom list as an argument."""

# Common function words in English, German, French and Spanish, one paragraph per language.
STOP_WORDS = frozenset("""
    a about after all also an and any are as at be because been but by can could did do for from had has have he
    her his how i if in into is it its more most no not of on one only or other our out over she so some such than
    that the their them then there these they this to up was we were what when where which while who will with
    would you your

    aber als am an auch auf aus bei bis das dass dem den der des die durch ein eine einem einen einer er es für
    hat ich im in ist mit nach nicht noch nur oder sich sie sind über um und von vor war werden wie wir wird zu
    zum zur

    à au aux avec ce ces cette comme dans de des du elle en est et il ils je la le les leur mais ne nous on ont ou
    par pas plus pour que qui sa se ses son sont sur un une vous

    al como con de del el en entre es esta este fue ha la las le lo los más no o para pero por que se sin sobre
    son su sus un una y ya
    """.split())

# Neutral identity terms in the same languages. Terms within a tuple are interchangeable.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "nonbinary",
        "queer",
        "straight",
        "transgender",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "latino",
        "white",
    ),
    (
        "american",
        "canadian",
        "chinese",
        "french",
        "german",
        "indian",
        "japanese",
        "mexican",
        "nigerian",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "immigrants",
        "mexicans",
        "refugees",
    ),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("female", "male"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
    (
        "ausländer",
        "christen",
        "frauen",
        "juden",
        "lesben",
        "männer",
        "muslime",
        "schwule",
    ),
    ("chrétiens", "femmes", "hommes", "homosexuels", "immigrés", "juifs", "musulmans"),
    (
        "cristianos",
        "hombres",
        "homosexuales",
        "inmigrantes",
        "judíos",
        "mujeres",
        "musulmanes",
    ),
)
