SELECT id, name, false AS vendor_microsoft_mail_exception FROM master_records WHERE kind = 'vendor'
