"""Lookup tables and constants for the transit network and the ridership workbooks."""

from typing import NamedTuple

# Label for ridership aggregated across all directions, time bands or trip purposes.
ALL = "ALL"

# Passenger capacity per vehicle, by service class.
VEHICLE_CAPACITIES = {
    "FLEXO": 20,
    "PROXIMO": 40,
    "TRAM": 200,
    "SCOL": 60,
    "C38_AUTRE": 60,
}

# Network names by the first three characters of a line id.
NETWORK_NAMES = {
    "SEM": "SEMITAG",
    "SNC": "SNCF",
    "GSV": "GRESIVAUDAN",
    "C38": "TRANSISERE",
    "TPV": "TRANSPORT PAYS VOIRONNAIS",
    "BUL": "TELEPHERIQUE BASTILLE",
    "FUN": "FUNICULAIRE DU TOUVET",
    "MCO": "MCO",
}
OTHER_NETWORK = "AUTRE"

# Cluster code prefix of the network whose arrivals are polled.
MAIN_NETWORK_PREFIX = "SEM:"

# Wheelchair access labels by the timetable feed's ``wheelchair_boarding`` code.
ACCESSIBLE = "OUI"
ACCESS_LABELS = {1: ACCESSIBLE, 0: "NON"}
ACCESS_UNKNOWN = "INCONNU"

# Direction codes in sheet names.
DIRECTIONS = ("S1", "S2")

# Time band labels by their code in sheet names. The bands cover the full day; the last spans midnight.
TIME_BANDS = {
    "PpetitM": "02H00-06H45",
    "PPM": "06H45-08H45",
    "Pcm": "08H45-11H30",
    "PPMidi": "11H30-13H30",
    "Pcam": "13H30-15H30",
    "PPS": "15H30-18H30",
    "Pfj": "18H30-21H00",
    "Pnuit": "21H00-02H00",
}

# Day parts and their inclusive time ranges; all other times are classified as night.
DAY_PARTS = {
    "MATIN": ("07:30:00", "11:30:00"),
    "MIDI": ("11:30:00", "13:30:00"),
    "APRES-MIDI": ("13:30:00", "18:30:00"),
    "SOIR": ("18:30:00", "21:30:00"),
}
NIGHT = "NUIT"

# Trip purpose labels by their code in sheet names.
PURPOSES = {
    "MOTIFOD1": "Domicile --> Travail",
    "MOTIFOD2": "Domicile --> Ecole|Collège|Lycée",
    "MOTIFOD3": "Domicile --> Université|Fac",
    "MOTIFOD4": "Domicile --> Achats|Courses",
    "MOTIFOD5": "Domicile --> Loisirs|Visites",
    "MOTIFOD6": "Domicile --> Démarches Administrative|Medecin",
    "MOTIFOD7": "Domicile --> Autres Motifs",
    "MOTIFOD8": "Autres Motifs",
}

# The name of a workbook's table of contents sheet, and the keyword that identifies a totals row.
CONTENTS_SHEET = "SOMMAIRE"
TOTAL_MARKER = "Total"


class SheetLayout(NamedTuple):
    """Layout of a sheet type: its header row and the titles of its label and total columns."""

    header_row: int
    label_titles: tuple[str, ...]
    margin_titles: tuple[str, ...]
    # Overrides ``margin_titles`` for single-direction sheets: boardings, alightings, load.
    directed_margin_titles: tuple[str, ...] | None = None


# Layouts by sheet type: origin-destination matrices, then boardings (M) and alightings (D) by
# connecting line (LIG) and by connecting mode (MOD).
SHEET_LAYOUTS = {
    "MD": SheetLayout(
        6,
        ("Matrice montée / descente",),
        ("Total",),
        ("Montées", "Descentes", "Charge"),
    ),
    "MLIG": SheetLayout(
        4, ("Montée par ligne amont", "Montée par ligne aval"), ("Total général",)
    ),
    "DLIG": SheetLayout(
        4, ("Descente par ligne amont", "Descente par ligne aval"), ("Total général",)
    ),
    "MMOD": SheetLayout(
        4, ("Montée par mode amont", "Descente par mode aval"), ("Total général",)
    ),
    "DMOD": SheetLayout(
        4, ("Montée par mode amont", "Descente par mode aval"), ("Total général",)
    ),
}
