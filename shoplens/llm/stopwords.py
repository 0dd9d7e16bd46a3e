"""Function words of the languages that page and text classifiers tell apart."""

STOP_WORDS = {
    "de": (
        "der die das den dem des ein eine einer eines einem einen und oder aber nicht auch ist sind war waren "
        "wird werden hat haben mit von vom zu zum zur bei nach aus auf für im in an am als wie wenn dass daß "
        "sich er sie es wir ihr ich man noch nur so über unter durch um"
    ).split(),
    "en": (
        "the a an and or but not is are was were be been has have had with of to in on at by for from as if "
        "that this these those it its he she we they you i his her their our there which who what when will "
        "would can could may than then so no into about over under"
    ).split(),
    "es": (
        "el la los las un una unos unas y o pero no es son era eran ser ha han con de del a al en por para "
        "como si que se su sus lo le les este esta estos estas él ella nosotros ellos yo más muy ya sin "
        "sobre entre hasta desde cuando"
    ).split(),
    "fr": (
        "le la les un une des et ou mais ne pas est sont était étaient être a ont avec de du au aux en dans "
        "par pour comme si que qui se sa son ses ce cet cette ces il elle nous vous ils elles je plus très "
        "sans sur sous entre quand"
    ).split(),
}
