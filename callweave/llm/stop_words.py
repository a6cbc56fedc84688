"""Stop words for each supported language, keyed by ISO 639-1 code."""

STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by this are at from or an have not but".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par au sur pas avec à il ne se plus".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero".split(),
}
