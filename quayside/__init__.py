"""quayside: a Spark-native warehouse for landed passenger manifests and staff rosters.

Raw CSV manifest files and tab-delimited roster files land as lines; quayside stages
them as files, parses them under three schema regimes (header-named strings, lenient
typed text tables, strict typed loads), cleans and buckets the rows, maintains
managed, external and partitioned tables, and answers the reports built on them.
Everything runs as DataFrame / SQL plans so Catalyst prunes, pushes down and
code-generates the work.
"""

MANIFEST_COLUMNS = [
    # The twelve passenger-manifest columns, in the standard header order.
    "PassengerId", "Survived", "Pclass", "Name", "Sex", "Age",
    "SibSp", "Parch", "Ticket", "Fare", "Cabin", "Embarked",
]

STANDARD_HEADER = ",".join(MANIFEST_COLUMNS)
