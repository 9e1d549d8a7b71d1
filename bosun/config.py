"""Club configuration: product catalog, form labels and wording.

Everything here is data, not logic. Operators take these values as
arguments with these defaults, so a different club (or a renamed product)
only needs a different configuration.
"""

from __future__ import annotations

# Product-name suffixes that mark a membership line ("2026 Family Membership").
MEMBERSHIP_SUFFIXES: tuple[str, ...] = (
    "Family Membership",
    "Partner Membership",
    "Individual Membership",
    "Emeritus Membership",
    "Junior Membership",
)

# Exact product names of the mooring spots sold in the shop.
MOORING_NAMES: tuple[str, ...] = (
    "Shoreline",
    "Water-Row A",
    "Water-Row B",
    "Water-Row C",
    "Water-Row D",
    "Water-Row E",
    "Water-Row F",
    "Water-Row H",
    "Water-Row I",
)

# Exact product name of the mooring service add-on.
MOORING_SERVICE = "Mooring Services"

# Accounts that many people buy through, such as the club's counter: they say nothing about who belongs together.
SHARED_ACCOUNTS: tuple[str, ...] = ("frontdesk@example.org",)

# Product lists used by the yearly reports.
ORDER_REPORT_PRODUCTS: tuple[str, ...] = MEMBERSHIP_SUFFIXES + MOORING_NAMES
MOORING_REPORT_PRODUCTS: tuple[str, ...] = MOORING_NAMES + (MOORING_SERVICE,)

# Photo-consent question and the one answer that means "yes".
PHOTO_LABEL = "Club Photography"
PHOTO_CONSENT = "The club may publish my child's photo."

# Membership-form labels read by the order reports (last answer wins).
RENEWAL_LABEL = "Confirm Membership Type"
HOME_PHONE_LABEL = "Home Phone"
CELL_PHONE_LABEL = "Cell Phone"
PRIMARY_ADDRESS_LABEL = "Primary Address"
SECONDARY_NAME_LABEL = "Secondary Member Name"
SECONDARY_EMAIL_LABEL = "Secondary Member Email"
EMERGENCY_NAME_LABEL = "Emergency Contact Name"
EMERGENCY_PHONE_LABEL = "Emergency Contact Phone"
CHILD_LABELS: tuple[str, ...] = tuple(f"Child Family Member #{n}" for n in range(1, 6))

# Mooring-form labels read by the order reports.
MOORING_PHONE_LABEL = "Phone"
BOAT_TYPE_LABEL = "Type of Boat"
BOAT_COLOR_LABEL = "Boat Color"
PERMIT_LABEL = "Town Boat Permit #"

# Person labels of the membership form, as the directories read them.
PRIMARY_NAME_LABELS: tuple[str, ...] = ("Primary Member Name", "Primary Membership Name")

# Attribute labels of the flat member directory: output column -> accepted labels.
DIRECTORY_ATTRIBUTES: dict[str, tuple[str, ...]] = {
    "renewal_type": ("Confirm Membership Type",),
    "home_address": ("Primary Address", "Address"),
    "home_phone": ("Home Phone",),
    "cell_phone": ("Cell Phone",),
    "primary_name": ("Primary Member Name",),
    "primary_email": ("Primary Email",),
    "secondary_name": ("Secondary Member Name",),
    "emergency_contact": ("Emergency Contact Name",),
    "emergency_phone": ("Emergency Contact Phone",),
    "child_photo": (PHOTO_LABEL,),
    "child_1_name": ("Child Family Member #1",),
    "child_2_name": ("Child Family Member #2",),
    "child_3_name": ("Child Family Member #3",),
    "child_4_name": ("Child Family Member #4",),
    "child_5_name": ("Child Family Member #5",),
}

# Person entries of the nested member directory (children 1 to 4 only).
NESTED_PERSON_LABELS: tuple[str, ...] = (
    "Primary Member Name",
    "Primary Membership Name",
    "Secondary Member Name",
    "Child Family Member #1",
    "Child Family Member #2",
    "Child Family Member #3",
    "Child Family Member #4",
)
NESTED_CHILD_LABELS: tuple[str, ...] = NESTED_PERSON_LABELS[3:]

# Attribute labels of the nested member directory: output column -> labels.
NESTED_ATTRIBUTES: dict[str, tuple[str, ...]] = {
    "address": ("Address", "Primary Address"),
    "photography": (PHOTO_LABEL,),
    "home_phone": ("Home Phone",),
    "cell_phone": ("Cell Phone",),
    "emergency_contact_name": ("Emergency Contact Name",),
    "emergency_contact_phone": ("Emergency Contact Phone",),
    "confirm_membership_type": ("Confirm Membership Type",),
}

# Mooring roster attributes from the form: output column -> labels.
ROSTER_FORM_ATTRIBUTES: dict[str, tuple[str, ...]] = {
    "primary_name": ("Name",),
    "primary_email": ("Email",),
    "type_of_boat": ("Type of Boat",),
    "color": ("Boat Color",),
    "location_answer": ("Location",),
    "town_boat_permit": ("Town Boat Permit #",),
    "identify_boat": ("Identifying features of the boat",),
    "address": ("Address",),
    "phone": ("Phone",),
}
# Mooring roster attributes from the variant options: output column -> option names.
ROSTER_VARIANT_ATTRIBUTES: dict[str, tuple[str, ...]] = {
    "letter": ("Letter",),
    "row_option": ("Row",),
}

# Booking notification actions.
ACTION_SCHEDULED = "scheduled"
ACTION_RESCHEDULED = "rescheduled"
ACTION_CHANGED = "changed"
ACTION_CANCELED = "canceled"
ACTION_ORDER_COMPLETED = "order.completed"

# Destination name of bookings without forms.
RESERVATIONS = "Reservations"

# Processor charge descriptions start with this prefix, followed by the buyer's email.
CHARGE_PREFIX = "Charge for"

# Provider name of card payments in shop payment documents.
CARD_PROVIDER = "CARDPAY"

# Declared lengths of the text columns of the stored line table.
LINE_TEXT_LIMITS: dict[str, int] = {
    "id": 24,
    "order_number": 20,
    "channel": 20,
    "customer_email": 255,
    "billing_first_name": 50,
    "billing_last_name": 50,
    "billing_address1": 255,
    "billing_address2": 255,
    "billing_city": 100,
    "billing_state": 20,
    "billing_country_code": 20,
    "billing_postal_code": 20,
    "billing_phone": 20,
    "fulfillment_status": 20,
    "line_item_id": 24,
    "variant_id": 36,
    "sku": 20,
    "product_id": 24,
    "product_name": 255,
    "image_url": 255,
    "line_item_type": 20,
    "channel_name": 50,
    "external_order_reference": 50,
    "price_tax_interpretation": 20,
}

# Default report year of the jobs: the last full year of the landed feeds.
DEFAULT_YEAR = 2026

# Columns of the wide class roster and the form question that each holds the answer to.
ROSTER_QUESTIONS = {
    "sailor_name": "Sailor Name",
    "sailor_age": "Sailor Age",
    "swim_test": "Swim Test Passed?",
    "medical_notes": "Allergies / Medical Notes",
    "shirt_size": "T-Shirt Size",
    "guests": "Number of Guests",
    "diet": "Dietary Needs",
    "boat_name": "Boat Name",
    "sail_number": "Sail Number",
    "crew": "Crew Count",
    "experience": "Experience Level",
    "goals": "Goals",
    "waiver": "Waiver Accepted",
}
