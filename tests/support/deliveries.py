"""Synthetic CSV deliveries for the tests. Most are intentionally invalid."""

ADVISER_HEADER = "adviser_sk,adviser_id,first_name,last_name,region,experience_level,hire_date,is_active"
CLIENT_HEADER = "client_sk,client_id,first_name,last_name,date_of_birth,gender,city,country,acquisition_channel"
CONTRACT_HEADER = (
    "contract_sk,contract_id,adviser_sk,client_sk,product_sk,signing_date_sk,contract_value,commission,"
    "premium_monthly,duration_months,status"
)

# Each file is a (table name, lines) tuple.
VALID_FILES = [
    ("dim_adviser", [ADVISER_HEADER, '1,A1,Ada,"Lo, ""Ve""",Ulm,Mid,2020-02-29,0', ""]),
    (
        "dim_adviser",
        [
            ADVISER_HEADER.removesuffix(",is_active"),
            f"002,A2,{'𝒳' * 50},Bo, Ulm,Junior,2021-01-01",
        ],
    ),
    ("dim_client", [CLIENT_HEADER, "1,K1,Cy,Do,1990-01-01,NaN,Ulm,Austria,Web"]),
    (
        "dim_client",
        [
            '"city",client_id,client_sk,first_name,last_name,date_of_birth,acquisition_channel',
            "Ulm,K2,-2,Ed,Fu,1900-01-01,Event",
        ],
    ),
    (
        "dim_product",
        [
            "product_sk,product_id,product_name,product_category,provider,risk_level",
            "5000000000,P1,Plan,Pension,X,Low",
        ],
    ),
    (
        "fact_contracts",
        [CONTRACT_HEADER, "", '1,C1,1,1,5000000000,20200101,100,5.5,"",12,Active'],
    ),
    (
        "fact_contracts",
        [CONTRACT_HEADER, '"2",c1,2,-2,5000000000,20261231,-0.01,0,NaT,-32768,nan'],
    ),
    ("fact_contracts", ["a header that no record depends on"]),
    ("notes", ['ignored "entirely']),
]


def make_contract_file(**overrides: str) -> tuple[str, list[str]]:
    """Build a file with one additional contract record, which is valid unless `overrides` invalidate it."""
    fields = dict(
        zip(
            CONTRACT_HEADER.split(","),
            "9,C9,1,1,5000000000,20240229,1.00,1.00,1.00,1,Active".split(","),
        )
    )
    return "fact_contracts", [CONTRACT_HEADER, ",".join((fields | overrides).values())]


INVALID_FILES = {
    "unclosed quote": make_contract_file(status='"Active'),
    "quote inside a bare field": make_contract_file(status='Act"ive'),
    "text after a closing quote": make_contract_file(status='"Act"ive'),
    "extra field": make_contract_file(status="Active,"),
    "line of spaces": ("fact_contracts", [CONTRACT_HEADER, " "]),
    "unknown column": (
        "dim_adviser",
        [f"{ADVISER_HEADER},extra", "9,A9,a,b,c,d,2020-01-01,1,x"],
    ),
    "repeated column": (
        "dim_adviser",
        [f"{ADVISER_HEADER},region", "9,A9,a,b,c,d,2020-01-01,1,c"],
    ),
    "empty header": ("dim_client", ["", "9,K9,a,b,1990-01-01,,c,d,e"]),
    "missing header": ("dim_client", [None, "9,K9,a,b,1990-01-01,,c,d,e"]),
    "absent required column": ("fact_contracts", ["contract_sk,status", "9,Active"]),
    "null in a required column": make_contract_file(commission='"NaN"'),
    "null in a column with a default": (
        "dim_client",
        [CLIENT_HEADER, "9,K9,a,b,1990-01-01,,c,,e"],
    ),
    "padded number": make_contract_file(duration_months=" 1"),
    "number with a plus": make_contract_file(contract_sk="+9"),
    "number with a line break": make_contract_file(duration_months="1\n"),
    "foreign digits": make_contract_file(adviser_sk="١"),
    "small integer out of range": make_contract_file(duration_months="32768"),
    "integer out of range": make_contract_file(signing_date_sk="2147483648"),
    "big integer out of range": make_contract_file(client_sk="9223372036854775808"),
    "three decimals": make_contract_file(contract_value="1.000"),
    "bare decimal point": make_contract_file(premium_monthly="1."),
    "seventeen digits": make_contract_file(commission="0" * 17),
    "impossible date": ("dim_client", [CLIENT_HEADER, "9,K9,a,b,2023-02-29,,c,d,e"]),
    "short date": ("dim_client", [CLIENT_HEADER, "9,K9,a,b,2023-2-01,,c,d,e"]),
    "spelled-out flag": (
        "dim_adviser",
        [ADVISER_HEADER, "9,A9,a,b,c,d,2020-01-01,true"],
    ),
    "over-long text": make_contract_file(status="s" * 21),
    "very long quoted text": make_contract_file(status='"' + 'a""' * 20_000 + '"'),
    "repeated surrogate key": make_contract_file(contract_sk="01"),
    "repeated business key": make_contract_file(contract_id='"C1"'),
    "unknown adviser": make_contract_file(adviser_sk="3"),
    "unknown client": make_contract_file(client_sk="2"),
    "unknown product": make_contract_file(product_sk="1"),
    "day before the calendar": make_contract_file(signing_date_sk="20191231"),
    "day that does not exist": make_contract_file(signing_date_sk="20230229"),
}


def delivery(
    delivery_id: int, files: list[tuple[str, list[str | None]]]
) -> list[tuple]:
    """Build the `staging_lines` rows for the given files. A None entry simulates a missing line."""
    return [
        (delivery_id, table, file_no, line_no, text)
        for file_no, (table, lines) in enumerate(files)
        for line_no, text in enumerate(lines, start=1)
        if text is not None
    ]


def generate_edge_case_deliveries() -> list[tuple]:
    """Generate staging rows for valid, incomplete and irrelevant deliveries, plus one delivery per error case."""
    deliveries = [
        [file for file in VALID_FILES if file[0] != "dim_client"],
        VALID_FILES,
        VALID_FILES[-1:],
        [*VALID_FILES, make_contract_file()],
        *[[*VALID_FILES, file] for file in INVALID_FILES.values()],
    ]
    return [
        line
        for i, files in enumerate(deliveries)
        for line in delivery(2**33 * i - 1, files)
    ]
