"""Recognising licences by their sentences.

Texts are normalised and searched for whole sentences known from licence
notices, also where they are wrapped over several lines. Each gets its identifier, and rules name the licence that a sequence of
identifiers stands for. Longer rules come first, so that the sentences of a
dual licence aren't read as two licences. Known sentences in no rule are
reported as unknown licences, as a person should look at them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentences of common licence notices, normalised: lower case, words of letters, digits and dots.
# A star stands for a name of up to 100 characters.
SENTENCES = {
    "licensed under the apache license version 2.0": "apache2",
    "licensed under the apache license version 2.0 the license": "apache2",
    "this file is licensed under the apache license version 2.0": "apache2",
    "you may not use this file except in compliance with the license": "apacheuse",
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "this project is licensed under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
    " documentation files the software to deal in the software without restriction including without limitation"
    " the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to"
    " permit persons to whom the software is furnished to do so subject to the following conditions": "mitgrant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions"
    " of the software": "mitnotice",
    "redistribution and use in source and binary forms with or without modification are permitted provided that"
    " the following conditions are met": "bsdgrant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the"
    " following disclaimer": "bsdsource",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the"
    " following disclaimer in the documentation and or other materials provided with the distribution": "bsdbinary",
    "neither the name of * nor the names of its contributors may be used to endorse or promote products derived"
    " from this software without specific prior written permission": "bsdendorse",
    "this work is licensed under the gnu general public license version 3": "gpl3",
    "this program is free software": "gplfree",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by"
    " the free software foundation": "gplterms",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by"
    " the free software foundation either version 2 of the license or at your option any later version": "gplterms2",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by"
    " the free software foundation either version 3 of the license or at your option any later version": "gplterms3",
    "licensed under the gnu general public license version 2": "gpl2",
    "licensed under the gnu general public license version 3": "gpl3",
    "either version 2 of the license or at your option any later version": "orlater2",
    "either version 3 of the license or at your option any later version": "orlater3",
    "licensed under cc by nc 4.0": "ccbync4",
    "licensed under cc by 4.0": "ccby4",
    "licensed under cc by sa 4.0": "ccbysa4",
    "all rights reserved": "reserved",
}

# Sequences of sentence identifiers and the licences they stand for, in the order in which they are tried.
# "All rights reserved" just before a full grant belongs to its copyright line.
RULES = (
    (("reserved", "bsdgrant", "bsdsource", "bsdbinary", "bsdendorse"), "BSD-3-Clause"),
    (("reserved", "bsdgrant", "bsdsource", "bsdbinary"), "BSD-2-Clause"),
    (("reserved", "mitgrant", "mitnotice"), "MIT"),
    (("bsdgrant", "bsdsource", "bsdbinary", "bsdendorse"), "BSD-3-Clause"),
    (("bsdgrant", "bsdsource", "bsdbinary"), "BSD-2-Clause"),
    (("gplfree", "gplterms", "orlater2"), "GPL-2.0-or-later"),
    (("gplfree", "gplterms", "orlater3"), "GPL-3.0-or-later"),
    (("gplfree", "gplterms2"), "GPL-2.0-or-later"),
    (("gplfree", "gplterms3"), "GPL-3.0-or-later"),
    (("gplfree", "orlater2"), "GPL-2.0-or-later"),
    (("gplfree", "orlater3"), "GPL-3.0-or-later"),
    (("gpl2", "orlater2"), "GPL-2.0-or-later"),
    (("gpl3", "orlater3"), "GPL-3.0-or-later"),
    (("apache2", "apacheuse"), "Apache-2.0"),
    (("mitgrant", "mitnotice"), "MIT"),
    (("apache2",), "Apache-2.0"),
    (("mit",), "MIT"),
    (("gpl2",), "GPL-2.0-only"),
    (("gpl3",), "GPL-3.0-only"),
    (("ccbync4",), "CC-BY-NC-4.0"),
    (("ccbysa4",), "CC-BY-SA-4.0"),
    (("ccby4",), "CC-BY-4.0"),
    (("reserved",), "proprietary"),
)


# Marks the end of a sentence in normalised text; a line end may be one or not.
END = "\f"


def normalised(text: Column) -> Column:
    """Lower case, with spaces for everything but letters, digits, inner dots, line ends and ends of sentences."""
    lines = F.replace(F.replace(F.lower(text), F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n"))
    ended = F.regexp_replace(lines, r"[.;:](?=\s)|\n[^\p{L}\p{N}\n]*+\n", END)
    return F.regexp_replace(ended, r"[^\p{L}\p{N}.\n\f]+|\.(?![0-9])", " ")


def known_sentences() -> str:
    """A pattern for the known sentences in normalised text, the longest first, each after its number if it has one."""
    longest_first = sorted(SENTENCES, key=len, reverse=True)
    patterns = [s.replace(".", r"\.").replace(" ", r"[ \n]+").replace("*", r"[\s\S]{1,100}?") for s in longest_first]
    return r"(?:^|[\n\f])[ \n]*+(?:[0-9a-z] +)?(" + "|".join(patterns) + r") *+(?=[\n\f]|\z)"


def recognise_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``sentences`` and ``licences``, both in order of the text.

    ``sentences`` holds the identifiers of the known sentences. ``licences``
    holds what the rules make of them; identifiers that no rule takes become
    ``unknown``. Both are empty for texts without known sentences, empty and
    null ones among them. Sentences end at full stops, semicolons and colons
    before white space and at empty lines, and may end at any line end.
    """
    names = F.create_map(*[F.lit(x) for pair in SENTENCES.items() for x in pair])
    # Each sentence is looked up in a small map of literals; texts never leave their task.
    text = normalised(F.coalesce(F.col(text_col), F.lit("")))
    found = F.regexp_extract_all(text, F.lit(known_sentences()), F.lit(1))

    def name(sentence: Column) -> Column:
        plain = F.regexp_replace(sentence, r"[ \n\f]+", " ")
        for known in SENTENCES:
            if "*" in known:
                before, after = known.split("*")
                plain = F.when(plain.startswith(before) & plain.endswith(after), F.lit(known)).otherwise(plain)
        return F.element_at(names, plain)

    found = F.transform(found, name)
    # Sequences are matched as text: every identifier between semicolons.
    left = F.concat(F.lit(";"), F.array_join("sentences", ";;"), F.lit(";"))
    for sequence, licence in RULES:
        left = F.replace(left, F.lit("".join(f";{s};" for s in sequence)), F.lit(f"={licence}="))
    left = F.regexp_replace(left, ";[a-z0-9]+;", "=unknown=")
    licences = F.filter(F.split(left, "[=;]+"), lambda x: x != "")
    return docs.select(F.col(id_col).alias("doc_id"), found.alias("sentences")).withColumn("licences", licences)
