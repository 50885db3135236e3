SELECT unnest(['vendor_onboarding', 'internal_onboarding', 'client_onboarding',
               'end_client_onboarding', 'bgv', 'bgv_doc_submission', 'sow_signing',
               'crc_confirmation']) AS event_type
