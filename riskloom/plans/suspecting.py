"""The suspect mart: members who probably have an HCC that has not been billed this year."""

from pyspark.sql import DataFrame

from riskloom.operators import (
    clinical,
    conditions,
    staging,
    suspect_lists,
    suspect_rules,
)
from riskloom.options import RunOptions
from riskloom.plans.base import Plan, step

_CLINICAL_FEEDS = ("lab_results", "observations", "medications")
_CLAIMS_FEEDS = ("pharmacy_claims",)

# Small extracts of the large feeds. Materializing them lets all rules, in both marts, share one scan of each feed.
_RULE_INPUTS = ("comorbidities", "high_body_mass", "findings_without_diagnoses")


def get_suspect_inputs(options: RunOptions) -> tuple[str, ...]:
    """Return the names of the input tables the suspect mart needs for the enabled feeds."""
    enabled_feeds = (
        *(_CLINICAL_FEEDS if options.clinical else ()),
        *(_CLAIMS_FEEDS if options.claims else ()),
    )
    return ("diagnoses", "code_sets", *enabled_feeds)


class SuspectPlan(Plan):
    """Relations of the suspect mart. Those prefixed with `suspect_` are its published tables."""

    def _feed(self, name: str) -> DataFrame:
        """Return the named feed, or an empty DataFrame if it is disabled."""
        return (
            self.inputs[name]
            if name in get_suspect_inputs(self.options)
            else self.inputs.empty(name)
        )

    @step
    def prepared_conditions(self) -> DataFrame:
        """Conditions with SNOMED codes translated. May contain duplicates."""
        return conditions.prepare_conditions(self.inputs["diagnoses"], self.values)

    @step
    def mapped_conditions(self) -> DataFrame:
        """Conditions that map to an HCC. May contain duplicates."""
        return conditions.map_conditions_to_hccs(self.prepared_conditions, self.values)

    @step
    def coding_history(self) -> DataFrame:
        """Recorded and billed dates for each member's HCCs."""
        return conditions.coding_history(self.mapped_conditions, self.options.as_of)

    @step
    def comorbidities(self) -> DataFrame:
        """Conditions used by the suspect rules."""
        return suspect_rules.comorbidities(self.prepared_conditions, self.values)

    @step
    def numeric_observations(self) -> DataFrame:
        """Observations with a numeric result."""
        return clinical.numeric_observations(
            staging.coded_observations(self._feed("observations"))
        )

    @step
    def high_body_mass(self) -> DataFrame:
        """BMI readings that may indicate morbid obesity."""
        return suspect_rules.high_body_mass(self.numeric_observations, self.values)

    @step
    def egfr_reports(self) -> DataFrame:
        """Unparsed eGFR lab results. May contain duplicates."""
        return clinical.egfr_reports(
            staging.resolve_lab_result_codes(self._feed("lab_results")), self.values
        )

    @step
    def medications(self) -> DataFrame:
        """Medications from pharmacy claims and clinical records."""
        return clinical.combine_medications(
            self._feed("pharmacy_claims"), self._feed("medications")
        )

    @step
    def comorbidity_suspects(self) -> DataFrame:
        """Suspects based on diabetes with early-stage kidney disease."""
        return suspect_rules.find_diabetes_with_kidney_disease(self.comorbidities)

    @step
    def obesity_suspects(self) -> DataFrame:
        """Suspects based on high BMI readings, paired with each comorbidity from the same year."""
        return suspect_rules.find_morbid_obesity(
            self.high_body_mass, self.comorbidities
        )

    @step
    def depression_screen_suspects(self) -> DataFrame:
        """Suspects based on recent positive depression screenings."""
        return suspect_rules.find_positive_depression_screens(
            self.numeric_observations, self.values
        )

    @step
    def kidney_lab_suspects(self) -> DataFrame:
        """Suspects based on persistently low eGFR."""
        egfr_window = suspect_rules.build_egfr_window(
            clinical.parse_egfr_values(self.egfr_reports)
        )
        return suspect_rules.classify_kidney_disease_stage(egfr_window)

    @step
    def medication_suspects(self) -> DataFrame:
        """Suspects based on recently dispensed antidepressants."""
        return suspect_rules.find_antidepressant_use(
            self.medications, self.values, self.options.as_of
        )

    @step
    def findings_without_diagnoses(self) -> DataFrame:
        """Findings from the screening, lab and medication rules."""
        findings_by_reason = {
            suspect_lists.OBSERVATION: self.depression_screen_suspects,
            suspect_lists.LAB_RESULT: self.kidney_lab_suspects,
            suspect_lists.MEDICATION: self.medication_suspects,
        }
        return suspect_lists.combine_rule_findings(findings_by_reason, self.values)

    def _findings(self, comorbidities: DataFrame) -> DataFrame:
        findings_by_reason = {
            suspect_lists.COMORBIDITY: suspect_rules.find_diabetes_with_kidney_disease(
                comorbidities
            ),
            suspect_lists.OBSERVATION: suspect_rules.find_morbid_obesity(
                self.high_body_mass, comorbidities
            ),
        }
        return suspect_lists.combine_rule_findings(
            findings_by_reason, self.values
        ).unionByName(self.findings_without_diagnoses)

    @step
    def findings(self) -> DataFrame:
        """Findings from all suspect rules."""
        self.store(*_RULE_INPUTS)
        return self._findings(self.comorbidities)

    @step
    def brief_findings(self) -> DataFrame:
        """The same members, HCCs, reasons and dates as `findings`, without the `contributing_factor` detail."""
        self.store(*_RULE_INPUTS)
        return self._findings(
            suspect_rules.get_latest_comorbidities_per_year(self.comorbidities)
        ).drop("contributing_factor")

    @step
    def suspect_list_all(self) -> DataFrame:
        """All evidence that a member has an HCC, and whether that HCC was billed this year."""
        self.store("coding_history", *_RULE_INPUTS)
        return suspect_lists.combine_suspects(
            self.coding_history, self.findings, self.values
        )

    @step
    def suspect_list_open(self) -> DataFrame:
        """Evidence for HCCs that have not been billed this year."""
        return suspect_lists.filter_open_suspects(self.suspect_list_all)

    @step
    def suspect_list_rollup(self) -> DataFrame:
        """One row per member and open HCC, with the latest evidence."""
        return suspect_lists.get_latest_evidence(self.suspect_list_open)

    @step
    def suspect_summary(self) -> DataFrame:
        """One row per living member with open suspects."""
        patients = self.inputs["patients"]
        return suspect_lists.count_suspects_per_member(
            self.suspect_list_open, patients, self.options.as_of
        )
